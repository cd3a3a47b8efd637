import pytest

#: Made-up rows: nulls, empty and long texts, repeated rows and ids, control strings, mixed scripts.
TEXTS = [
    (1, "one two three four five six seven eight. nine ten one two three.\nOne more line of words here. And yet another one.\n"),
    (2, None), (3, ""), (4, " \n\t"), (5, "word"), (5, "two words"), (None, "no id but a text"), (7, "a a a a a a a a"),
    (8, "MIT License, apache LICENSE; GNU general Public license"), (8, "MIT License, apache LICENSE; GNU general Public license"),
    (9, "été ÇA 你好 İ <|endoftext|> don't WE'LL 12345 \U0001f600!!!"), (10, "x" * 30_000), (11, "the quick brown fox " * 4000),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Small odd documents, with a column whose name an operator might use itself."""
    rows = [(i, t, "s" if n % 3 else None, "other") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
