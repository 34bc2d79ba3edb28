"""Small tables with odd rows, made up for these tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "ke", "lo", "mi", "su", "ta", "re"]) for _ in range(r.randint(1, 5)))
                    for _ in range(words))


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def copies_with_a_common_passage():
    """Sixty texts that begin alike, each followed by its edited copy."""
    passage, texts = prose(7000, 60), []
    for k in range(60):
        tail = prose(7100 + k, 40).split()
        texts += [" ".join([passage, *tail]), " ".join([passage, *("edited" if i % 5 in (1, 3) else w for i, w in enumerate(tail))])]
    return texts


def odd_documents(spark):
    """Null ids and texts, empty, blank and very long texts, repeated rows and ids."""
    long = prose(9, 60_000)
    rows = [(1, None), (2, ""), (3, "   \n"), (4, "!!! ???"), (5, long), (6, prose(1, 80)), (6, prose(1, 80)),
            (6, prose(2, 80)), (None, prose(3, 80)), (None, None), (7, "é ß 中文 \U0001f600"), (8, "a" * 5000)]
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
