"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id bigint, text string, size string, key string, id string, n_tokens string"


def documents(spark, texts):
    """Rows with ids from 0 and extra columns whose names operators use themselves."""
    return spark.createDataFrame([(n, t, "s", "k", "i", "t") for n, t in enumerate(texts)], SCHEMA).repartition(3)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgiklmnorstu") for _ in range(pick.randint(2, 9))) for _ in range(words))


def odd_texts():
    return [None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\nline \r\n", "ÄÖ é 日本語 😀", "x" * 5000, "<|endoftext|> in text", prose(1, 3000), "same text here", "same text here", "SAME text here"]
