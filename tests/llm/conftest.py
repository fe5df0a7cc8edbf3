"""Small hand-made tables shared by the tests of this folder."""

import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Texts invented for the tests: null, empty, blank, repeated, long and multilingual ones."""
    return [
        None,
        "",
        " \t\n",
        "one",
        "a b c a b c a b",
        "x y z\nx y z\n\n x y z \nend",
        "Ünï çödé 漢字 <b> & $5 | *",
        "same text here",
        "same text here",
        "  lead\x0b and\x1ctrail  \n\n",
        " ".join(f"w{i % 700}" for i in range(5000)),
        " ".join(f"word{i}" for i in range(60)),
    ]
