"""Sources: landed tables, the framed-message decoder, and stream readers."""
