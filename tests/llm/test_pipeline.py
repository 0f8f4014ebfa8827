"""Stages of the corpus pipeline on documents made up for the tests."""

import corpus_pipeline

NOTICE = "All rights reserved by the makers of this page and their friends"


def own(i, n=30):
    return " ".join(f"w{i}x{j}" for j in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")


def test_boilerplate_goes_whatever_its_share(spark):
    notices = [f"{NOTICE}, part {k}, which goes on for quite a while" for k in range(4)]
    rows = [(i, "\n".join([*notices, own(i)])) for i in range(12)]  # more than half of each text is shared
    copy = "\n".join(own(100 + k, 12) for k in range(5))
    rows += [(i, copy) for i in range(100, 115)] + [(None, copy)] * 12
    rows += [(i, f"{copy}\n{own(i, 3)}") for i in range(200, 212)]
    got = sorted((r.doc_id or 0, r.text, r.n_chars) for r in
                 corpus_pipeline.strip_lines(spark, documents(spark, rows), "").collect())
    want = [(i, own(i) if i is not None and i < 12 else t) for i, t in rows]
    assert got == sorted((i or 0, t, len(t)) for i, t in want)
