import os
import random

import pytest

# Executors' Python processes find the library the way this process does.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, topic string, score int"


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnlmd") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, short, repeated, near copies, very long, beyond ASCII."""
    base = prose(1, 80)
    return [None, "", " \n\t ", "Word", "word", "one two  three\nfour", base, base, base.replace(" ", "  ").upper(),
            base + " tail", base.rsplit(" ", 30)[0], prose(2, 60), "İstanbul ﬁ 日本語 😀 éá \x00\x1c ß",
            "1234 %%% ... 42", prose(3, 20_000), "x" * 5_000, "<|endoftext|> it's we'Re 'll ▁ a"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else "web", 1, "a", "b", 2)
            for i, t in enumerate(odd_texts)]
    rows += [rows[6], (None, odd_texts[6], "en", "web", 1, "a", "b", 2)]  # a repeated row, and one without an id
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
