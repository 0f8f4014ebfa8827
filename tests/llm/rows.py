"""Small documents made up for the tests, with odd rows, and reference word splitters."""

import random
import re

SCHEMA = "doc_id long, text string, n_words long, row string, _text string, key string"
SPACE = r"[\x20\x09-\x0D]+"


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def letter_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text or ""))


def texts(seed=0, n=60):
    """Random prose with shared lines, copies, NULL, empty, blank and very long texts."""
    rng = random.Random(seed)
    vocabulary = ["the", "Éa", "of", "re-do", "x1", "ß", "日本", "AND", "it.", "#1", "a|b", "on", "thing", "more"]
    line = lambda k: " ".join(rng.choice(vocabulary) for _ in range(k))
    shared = line(8)
    out = ["\n".join([line(rng.randint(1, 12)) for _ in range(rng.randint(1, 6))] + [shared] * (i % 3 == 0))
           for i in range(n)]
    out += [out[0], out[0], out[1] + " end", None, "", "  \n\t\n", "\n", " " + out[2] + " \r\n", line(30_000)]
    return out


def frame(spark, values):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, -1, "row", "text", "key") for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)
