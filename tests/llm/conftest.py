import random

import pytest

CLASHING = ("set", "row", "text_hash", "key1", "score", "n_words", "kept_text", "shard", "host")


def made_up_texts():
    """Texts made up for the tests: plain ones, copies, edited copies, and odd ones."""
    r = random.Random(7)
    vocabulary = ["".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(r.choice(vocabulary) + r.choice(["", "", "", "\n", ".", "\t"]) for _ in range(n))
    texts = [prose(r.randint(3, 200)) for _ in range(30)]
    passage = prose(50)
    texts += [texts[0]] * 3 + [texts[1].upper(), f"{texts[2]} one more", f"{prose(20)} {passage} {prose(9)}", f"{prose(60)} {passage}"]
    for k in range(3, 7):  # edited copies of one another, a few words apart
        words = texts[k].split(" ")
        for _ in range(4):
            words = list(words)
            words[r.randrange(len(words))] = r.choice(vocabulary)
            texts.append(" ".join(words))
    line = prose(25).replace("\n", " ")
    texts += [f"{prose(12)}\n{line}\n{prose(8)}", f"{line} and\n{line}\nend", prose(20_000), "la " * 3000]
    return texts + [None, None, "", "", " \n\t", "one", "one two", "one two", "é\xa0ü 中文 \U0001f600 x", "a\x00b c", "\n\n\n"]


@pytest.fixture(scope="session")
def corpus(spark):
    """(doc_id, text, lang, source): made-up rows with repeated and null ids and columns whose
    names the operators use themselves."""
    texts = made_up_texts()
    rows = [(i, t, [None, "en", "fr"][i % 3], "site" if i % 5 else None) for i, t in enumerate(texts)]
    rows += [rows[0], rows[3], (None, "no id here", "en", "site")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in CLASHING:
        df = df.selectExpr("*", f"'taken' AS `{name}`")
    return df.repartition(5).cache()


@pytest.fixture(scope="session")
def plain(corpus):
    """The made-up rows with an id and no row twice."""
    return corpus.select("doc_id", "text", "lang", "source").where("doc_id is not null").distinct().cache()


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
