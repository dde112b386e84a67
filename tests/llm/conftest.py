"""Small made-up documents with the oddities that real corpora have."""

import pytest

SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix boxing gloves into red liquor jugs"


def varied(seed: int, n: int) -> list[str]:
    """``n`` words that differ between seeds."""
    return [f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(n)]


def odd_texts() -> list[str | None]:
    base = varied(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    far = [*base[:60], *varied(2, 60)]
    shared = "This line of text is shared by many documents."
    return [
        None, "", " \n\t ", "one", "one two three", " ".join(base), " ".join(base), " ".join(near), " ".join(far),
        f"{shared}\n{SENTENCE}", f"{SENTENCE.upper()}\n  {shared.upper()}  \nend", f"a\n{shared}\n\n{shared}\n", shared,
        "a  b   c\n\n d\t\r\n", "é ü ß 漢字 😀 <|endoftext|>", " ".join(varied(3, 20_000)), f"{SENTENCE} " * 6,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, with columns whose names an operator might use itself."""
    rows = [(i * 3, text, ["en", "de", None][i % 3], f"s{i}", i) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
