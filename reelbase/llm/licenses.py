"""Licence names, notices and identifier tags in documents.

One Aho-Corasick automaton finds all known phrases in a text's words in a
single pass; words are runs of digits, letters and characters beyond ASCII,
with A-Z in lower case, so line breaks and punctuation inside a phrase don't
matter. Where the words of an identifier tag stand, the expression after it is
read by a shunting-yard parser that knows and, or, with and parentheses.

NULL and empty texts have no words, places or labels and score 0. Repeated rows
are scanned one by one. An expression that can't be parsed adds no labels.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm.common import documents, map_rows, utf8

# Licence names whose places are counted: phrase and label.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further names and sentences of well-known notices: phrase and label.
NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons": "cc",
    "licensed under cc": "cc",
    "all rights reserved": "reserved",
}
# Families of licence identifiers: how an identifier begins (lower case) and its label.
FAMILIES = {"mit": "mit", "apache-": "apache", "gpl-": "gpl", "lgpl-": "lgpl", "agpl-": "agpl", "bsd-": "bsd",
            "mpl-": "mpl", "epl-": "epl", "cc-": "cc", "cc0-": "cc", "isc": "isc", "zlib": "zlib",
            "unlicense": "unlicense"}
PERMISSIVE = {"mit", "apache", "bsd", "cc", "isc", "zlib", "unlicense"}
# How far one sign alone shows that the text is under a licence.
SURE_NAME, SURE_NOTICE, SURE_TAG = 0.6, 0.9, 0.99

_TAG_WORDS = "spdx license identifier"
_TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else b if b >= 128 else 32 for b in range(256))


class _Broken(ValueError):
    """An expression that doesn't follow the grammar."""


def family(identifier: str) -> str:
    """The label of a licence identifier; an unknown one is its own label."""
    name = identifier.lower().rstrip("+")
    return next((label for start, label in FAMILIES.items() if name.startswith(start)), name)


def evaluate(expression: str, allowed: set[str] = frozenset(PERMISSIVE)) -> tuple[set[str], bool] | None:
    """Labels in a licence expression, and whether its terms can be met with ``allowed`` ones only.

    ``or`` leaves a choice, ``and`` asks for both sides, ``with`` adds an
    exception that changes neither. None if the expression is broken.
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            raise _Broken
        (right, right_ok), (left, left_ok) = values.pop(), values.pop()
        values.append((left, left_ok) if operator == "with" else
                      (left | right, left_ok or right_ok if operator == "or" else left_ok and right_ok))

    wants_value = True
    try:
        for token in _TOKEN.findall(expression):
            word = token.lower()
            if wants_value != (word == "(" or word not in _BINDS and word != ")"):
                if values and wants_value is False and word not in _BINDS:
                    break  # text after the expression, such as the end of a comment
                raise _Broken
            if word == "(":
                waiting.append(word)
            elif word == ")":
                while waiting and waiting[-1] != "(":
                    apply()
                if not waiting:
                    raise _Broken
                waiting.pop()
            elif word in _BINDS:
                while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                    apply()
                waiting.append(word)
                wants_value = True
            else:
                values.append(({family(token)}, family(token) in allowed))
                wants_value = False
        while waiting:
            apply()
        return values[0] if len(values) == 1 and not wants_value else None
    except _Broken:
        return None


def _scanner():
    import ahocorasick

    phrases = ahocorasick.Automaton()
    for phrase in [*NAMES, *NOTICES, _TAG_WORDS]:
        phrases.add_word(f" {phrase} ", phrase)
    phrases.make_automaton()

    def scan(raw: bytes) -> dict:
        words = raw.translate(_FOLD).split()
        text = f" {b' '.join(words).decode()} "
        places, labels, sure, allowed = [], set(), {}, None
        for end, phrase in phrases.iter(text):
            if phrase == _TAG_WORDS:
                continue
            if phrase in NAMES:
                places.append(text.count(" ", 0, end - len(phrase)) - 1)
            label = NAMES.get(phrase) or NOTICES[phrase]
            labels.add(label)
            sure[phrase] = SURE_NAME if phrase in NAMES else SURE_NOTICE
        if _TAG_WORDS in text:
            for tag in _TAG.finditer(raw.decode()):
                if found := evaluate(tag[1]):
                    labels |= found[0]
                    sure[tag[1]] = SURE_TAG
                    allowed = found[1] if allowed is None else allowed and found[1]
        doubt = 1.0
        for x in sorted(sure.values()):
            doubt *= 1 - x
        return {"n_words": len(words), "places": sorted(places), "labels": sorted(labels),
                "base_labels": sorted({NAMES[p] for p in sure if p in NAMES}), "permissive": allowed,
                "score": 1 - doubt}

    def run(columns: dict) -> dict:
        return {"id": columns["id"], "found": [scan(text) for text in utf8(columns["text"])]}

    return run


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, places, base_labels, labels, permissive, score) of every document.

    ``places`` are the first words of all licence names, counted from 0;
    ``permissive`` says whether the identifier tags can be met with permissive
    licences, NULL without tags; ``score`` grows with the number and the kind of the signs.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = ("struct<n_words:bigint,places:array<bigint>,base_labels:array<string>,labels:array<string>,"
             "permissive:boolean,score:double>")
    return map_rows(rows, _scanner, f"id {id_type}, found {found}").select(F.col("id").alias(id_col), "found.*")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and labels of licence signs in every document."""
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.get("places", F.lit(0)).alias("first_word"),
        F.get("places", F.size("places") - 1).alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "permissive", "score")
