"""Small made-up documents for the corpus operators, odd rows among them."""

import pytest
from made_up import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, digest long"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: copies, near copies, null, empty, blank, very long and repeated rows."""
    base, shared = prose(1, 300), prose(2, 70)
    words = base.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    rows = [
        (1, base), (2, base), (3, near), (4, None), (5, ""), (6, " \n\t "), (7, prose(3, 20_000)),
        (8, prose(4, 40) + " " + shared), (9, shared + " " + prose(5, 40)), (10, "Same line\n" + prose(6, 30)),
        (None, prose(7, 60)), (None, None), (11, "ünï « códe » – …\n\n  x² \x1c <|endoftext|> it's"), (12, "one"), (12, "one"),
    ]
    return rows + [(100 + i, f"{'SAME' if i % 2 else ' same'} line \n{prose(100 + i, 12 + i)}\n") for i in range(12)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, two of them named as an operator might name its own."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "kept", 5) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
