import re
from collections import Counter

from roadwatch.llm.line_frequency import line_rules

WORD = re.compile("[^\x20\x09-\x0d]+")
LETTERS = str.maketrans("0123456789", "qrstuvyzjk")
COLUMNS = "doc_id long, text string, source string, n_words string"


def by_hand(text):
    words = WORD.findall(text or "")
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), duplicates, len(covered))


def prose(seed, n):
    """Made-up text of ``n`` different words."""
    return " ".join(f"w{seed}x{i}é" for i in range(n)).translate(LETTERS)


def test_statistics_match_a_plain_count(spark):
    texts = [
        None, "", " \t\n ", "a", "a a a a", "a b c a b c", "x\ny\nx\n x\n\n\nx", "Ünï # *$ <b>\x0b\x0c|&%\xa0z\x1cq",
        "one two three\none two three\r\none two three", prose(1, 3000) + "\n" + prose(1, 40), "tail\n",
    ]
    rows = [(i, t, "h", "clash") for i, t in enumerate(texts)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in line_rules(spark.createDataFrame(rows, COLUMNS)).collect():
        assert tuple(r[n] for n in names) == by_hand(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_shared_lines_go_and_depleted_documents_are_rejected(spark):
    notice = prose("notice", 60).replace("é", "")
    rows = [(i, f"{prose(i, 80)}\n{notice.upper() if i % 2 else notice}\n{prose(i, 9)}", "h", "") for i in range(30)]
    rows += [(100 + i, f"{prose(100 + i, 5)}\n{notice}\n{prose(100 + i, 7)}", "h", "") for i in range(2)]
    rows += [(200 + i, prose("copy", 90), "h", "") for i in range(40)]
    rows += [(300, f"{prose(300, 5)}\n{notice}", "other", ""), (301, f"{prose(301, 5)}\n{notice}", None, "")]
    got = {r.doc_id: r for r in line_rules(spark.createDataFrame(rows, COLUMNS), carried=("doc_id", "text")).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept and got[i].removed_lines == [1] and notice not in got[i].text.lower() for i in range(30))
    assert got[3].text == f"{prose(3, 80)}\n{prose(3, 9)}"
    assert not got[100].kept and not got[101].kept and not got[100].base_failed
    assert all(got[200 + i].kept for i in range(40)), "copies of one document are no boilerplate"
    assert got[300].kept and got[301].kept, "another host has its own counts"


def test_stub_pages_are_distinct_and_near_copies_are_one_document(spark):
    # Made-up hosts: one of pages that are mostly the same notice, one of near copies of a single text.
    notice, story = prose("notice", 60), prose("story", 200)
    rows = [(i, f"{notice}\n{prose(i, 12)}", "stubs", "") for i in range(40)]
    rows += [(100 + i, f"{story}\n{prose(100 + i, 4)}", "copies", "") for i in range(40)]
    got = {r.doc_id: r for r in line_rules(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert all(got[i].removed_lines == [0] and not got[i].kept for i in range(40))
    assert all(got[100 + i].removed_lines is None and got[100 + i].kept for i in range(40))


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, prose(1, 60), "h", ""), (1, prose(1, 60), "h", ""), (None, prose(2, 60), "h", "")]
    assert line_rules(spark.createDataFrame(rows, COLUMNS)).filter("kept").count() == 3
    assert line_rules(spark.createDataFrame([], COLUMNS)).count() == 0
