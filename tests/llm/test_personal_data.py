import re
import time

import numpy as np

from roadwatch.llm.personal_data import KINDS, fixed_spans, personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def by_hand(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(m.start(), 0, m.end()) for m in re.finditer(EMAIL, text)]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(CARD, text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    spans += [(m.start(), 3, m.end()) for m in re.finditer(PHONE, text) if 10 <= len(digits(m)) <= 15]
    return sorted(spans)


def test_fixed_forms_match_their_plain_patterns():
    """All addresses and numbers here are made up."""
    rng = np.random.default_rng(1)
    parts = ["a.b%c@d-e.f", "@x.y", "@", ".", "1.2.3.4", "0255.001.2.3", "999.1.1.1", "5", "-", " ", "é", "4111 1111 1111 1111", "4111111111111112", "+1 (434) 555-2368", "+", "(", "12", "\n", "x", "a@b@c.d@e.f"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.integers(1, 9)))
        assert fixed_spans(text) == by_hand(text), text


def test_long_strings_take_no_quadratic_time():
    for unit, end in (("1", ""), ("a", "@"), ("1.2.", "")):
        took = []
        for times in (20_000, 400_000):
            start = time.process_time()
            fixed_spans(unit * times + end)
            took.append(time.process_time() - start)
        # Twenty times the text: linear work takes about twenty times as long, quadratic work four hundred times.
        assert took[1] < 100 * took[0] + 0.2, unit


def test_credentials_are_learned_and_redacted(spark):
    """Keys and passwords here are random strings made up for the test."""
    rng = np.random.default_rng(2)
    secret = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))
    rows = [(i, f'é on that token = "{secret(40)}" in here', "x") for i in range(40)]
    rows += [(100 + i, f"then password={secret(18)} was there", "x") for i in range(40)]
    rows += [(200 + i, f"in {2000 + i} the 12345678{i} and model-{i}-types, chapter12 mail a{i}@b.org", "x") for i in range(80)]
    rows += [(300, None, "x"), (301, "", "x")]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), redact=True).collect()}
    assert all(got[i].text == 'é on that token = "[credential]" in here' for i in range(40))
    assert sum("credential" in got[100 + i].spans for i in range(40)) >= 36
    assert all(got[200 + i].spans.startswith(KINDS[0]) and got[200 + i].n_email == 1 for i in range(80))
    assert (got[300].text, got[300].spans, got[301].spans) == (None, "", "")
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
