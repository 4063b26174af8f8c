import random

import pytest

# Made-up texts: invented words, copies, a benchmark passage, symbols, odd characters and a fake token.
_RANDOM = random.Random(3)
_WORDS = ["".join(_RANDOM.choices("abdeilmnorstu", k=_RANDOM.randint(2, 8))) for _ in range(400)]


def prose(seed: int, n: int) -> str:
    words = random.Random(seed).choices(_WORDS, k=n)
    return " ".join(words[:n // 2]) + ".\n" + ", ".join(words[n // 2 :])


PASSAGE = prose(1, 90)


def texts() -> list[str | None]:
    long = prose(2, 30_000)
    return [
        None, "", " \n\t ", "one", "One two", "a b c d e", prose(3, 60), prose(3, 60), prose(3, 60) + " end", prose(4, 60).upper(),
        prose(5, 40) + " " + PASSAGE + " " + prose(6, 40), "été " + PASSAGE, PASSAGE[:450], PASSAGE[7:420] + "x", PASSAGE + PASSAGE,
        "ab " * 500, "x" * 900, "x" * 401, long, long + " more", "##$$ %%% <b>\n" * 12, "line one\nline one\n\nline one\r\n" + prose(7, 30),
        'the token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" and API_KEY:abc secret=token = abcdef1', "é AKIA" + "Q7" * 9 + " b",
        "key Zx9Kq2Lm7Pw4Rt8Vb3Nc6Hd1 ok", "İstanbul ſ Ǆ ́x <|endoftext|> it's x y 中文字 😀😀", prose(8, 9), prose(8, 9) + " tail",
    ]


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    """Ids and texts; the last row repeats an earlier one."""
    found = list(enumerate(texts(), start=5))
    return found + [found[6]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with more columns, whose names the operators use themselves."""
    extra = "text_key string, kept string, n_words string, label string, size string, ids string, places string"
    return spark.createDataFrame([(*row, *"abcdefg") for row in rows], f"doc_id long, text string, {extra}").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
