"""Small invented texts with odd cases, for tests of the corpus operators."""

import random


def texts(seed: int = 1, count: int = 120) -> list[tuple[int | None, str | None]]:
    """Random prose with copies, near copies, shared passages, odd and repeated rows."""
    rng = random.Random(seed)

    def words(n):
        return " ".join("".join(rng.choice("aeiourstlné") for _ in range(rng.randint(1, 9))) for _ in range(n))

    passages = [words(20) for _ in range(4)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(count):
        kind = rng.random()
        if rows and kind < 0.2:
            text = rng.choice(rows)[1]
        elif rows and kind < 0.35:
            parts = rng.choice(rows)[1].split(" ")
            parts[rng.randrange(len(parts))] = "changed"
            text = " ".join(parts)
        elif kind < 0.5:
            text = f"{words(rng.randint(1, 30))}\n{rng.choice(passages)}\n{words(5)}"
        else:
            text = words(rng.choice([1, 2, 3, 60, 200]))
        rows.append((i * 3, text))
    odd = [None, "", " \t\n", "a", "one two three", "ab " * 300, "x" * 4000, "漢字 🇫🇷 é́ ﬁ ß İ Σ", "a\x00b\x1cc\x85d\xa0e"]
    rows += [(1000 + i, t) for i, t in enumerate(odd)]
    return [*rows, rows[5], (rows[7][0], "another text with an id that is taken"), (None, "no id"), (None, rows[9][1])]


def frame(spark, rows):
    """The rows as a table with further columns, some named like results."""
    rows = [(i, t, "en", "src", len(t or ""), "odd", 7) for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars int, key string, score int"
    return spark.createDataFrame(rows, schema).repartition(4)
