"""Operators on single documents against brute force or the tokenizer libraries."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reelbase.llm import byte_bpe, decontamination, id_coder, licenses, line_dedup, quality, token_counts, token_files
from reelbase.llm.common import tokenizer_file
from tests.llm.rows import frame, letter_words, low, plain_words, texts

STRANGE = ["a", "b", " ", "  ", "\n", "'re", "'", "é", "23", "!", "<|endoftext|>", "\t", "　", "日本", "\x85", "\x1c",
           "😀", "▁", " the", "\r", "\x0b", "\x00", "ﬁ", "<s>"]


def strange_texts(seed, n, size=30):
    rng = random.Random(seed)
    return ["".join(rng.choice(STRANGE) for _ in range(rng.randint(0, size))) for _ in range(n)]


def test_quality_measures(spark):
    values = texts() + ["w " * 40, "a b c d e f g h a b c d e f g h i"]
    got = {r.doc_id: r for r in quality.quality_ledger(frame(spark, values)).collect()}
    assert len(got) == len(values)
    for i, text in enumerate(values):
        words = plain_words(text)
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        count, hit = Counter(windows), set()
        for j, w in enumerate(windows):
            if count[w] > 1:
                hit.update(range(j, j + 8))
        lines = [x for x in (text or "").split("\n") if plain_words(x)]
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines), len(lines) - len(set(lines)), len(hit))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == want


def test_quality_policies(spark):
    docs = frame(spark, texts() + ["w " * 40])
    ledger = quality.quality_ledger(docs)
    bits = [r.failed_rules for r in ledger.collect()]
    got = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablation(ledger, quality.PROSE).collect()}
    for i, rule in enumerate(quality.RULES):
        assert got[rule] == (sum(b >> i & 1 for b in bits), sum(b == 1 << i for b in bits))
    kept = quality.keep_passing(docs, quality.BASE)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not b & quality.BASE.mask for b in bits)
    assert quality.ablation(ledger.limit(0), quality.BASE).count() == 2


def test_long_words_only_where_spaces_end_them(spark):
    chinese, thai = "这是一段没有空格的普通文字，它说的是天气。", "ข้อความนี้ไม่มีช่องว่างระหว่างคำ"
    values = [" ".join(f"{i}{part * 2}" for i in range(25)) for part in (chinese, thai, "abcdefghijklm", "ab文")]
    bit = 1 << list(quality.RULES).index("word_length")
    got = {r.doc_id: r.failed_rules & bit for r in quality.quality_ledger(frame(spark, values)).collect()}
    assert got == {0: 0, 1: 0, 2: bit, 3: 0}
    assert {r.doc_id for r in quality.keep_passing(frame(spark, values)).collect()} == {0, 1, 3}


def test_common_lines_go(spark):
    values = texts()
    docs = frame(spark, values)
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs, line_dedup.index_lines(docs)).collect()}
    key = lambda line: low(line.strip(" \t\n\x0b\f\r"))
    held = Counter(k for t in values for k in {key(x) for x in (t or "").split("\n")})
    for i, text in enumerate(values):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or held[key(x)] < 10]
        assert (got[i].text or "") == "\n".join(kept)
        assert (got[i]["_n_lines"], got[i]["_n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert (got[i].n_words, got[i].key) == (-1, "key")


def test_line_runs_over_many_batches(spark):
    runs, held = line_dedup.LineRuns(spark, min_docs=3, level_size=2), Counter()
    rng = random.Random(5)
    for _ in range(5):
        batch = [bytes([rng.randrange(12)]) for _ in range(10)]
        held.update(batch)
        runs.add(spark.createDataFrame([(k,) for k in batch], "key binary"))
        assert {bytes(r.key) for r in runs.common().collect()} == {k for k, n in held.items() if n >= 3}
    assert [len(level) for level in runs.levels] == [1, 0, 1]


@pytest.mark.parametrize("block_chars", [40, 1 << 20])
def test_benchmark_windows(spark, block_chars):
    values = texts()
    items = [(1, values[3]), (2, "the OF"), (10, None), (11, "..."), (3, " ".join(letter_words(values[5])[2:14])), (None, "it x1 on")]
    got = {r.row.doc_id: r.found for r in decontamination.find_benchmark(
        frame(spark, values), spark.createDataFrame(items, "item_id int, text string"), block_chars=block_chars).collect()}
    windows = {}
    for item, text in items:
        words = letter_words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add("" if item is None else str(item))
    for i, text in enumerate(values):
        words, hit, found = letter_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if (w := tuple(words[j:j + size])) in windows:
                    found |= windows[w]
                    hit.update(range(j, j + size))
        assert (got[i].n_words, got[i].hit_words, got[i]["items"]) == (len(words), sorted(hit), sorted(found))


def test_benchmark_removal(spark):
    docs = frame(spark, ["Keep this. One two, three! And this", "one two three", None, "", "other"])
    items = spark.createDataFrame([(1, "ONE two three")], "item_id int, text string")
    got = {r.doc_id: r.text for r in decontamination.remove_benchmark(docs, items).collect()}
    assert got == {0: "Keep this. ! And this", 2: None, 3: "", 4: "other"}
    none = decontamination.remove_benchmark(docs, items.limit(0))
    assert none.columns == docs.columns and none.count() == 5


def test_bpe_tree_equals_whole_encoding():
    tree = byte_bpe.TreeEncoder(tokenizer_file(byte_bpe.RANKS), leaf=5, window=2)
    for text in strange_texts(1, 1500, 40):
        ids = tree.encode(text)
        assert ids == tree.bpe.encode_ordinary(text)
        assert tree.decode(ids) == text.encode()


def test_bpe_on_documents(spark):
    values = texts()
    tree = byte_bpe.TreeEncoder(tokenizer_file(byte_bpe.RANKS))
    for r in byte_bpe.round_trip_digests(frame(spark, values)).collect():
        text = values[r.doc_id] or ""
        ids = np.array(tree.bpe.encode_ordinary(text), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_prefix_counts():
    counter = token_counts.PrefixCounter(tokenizer_file(token_counts.MODEL), cache_words=50)
    for text in strange_texts(2, 200, 12):
        table = counter.tables([text])[0]
        size = lambda t: len(counter.pieces.encode(t))
        assert table.tolist() == [size(text[:n]) for n in range(len(text) + 1)]
        fits = token_counts.longest_prefix(table, 5)
        assert size(text[:fits]) <= 5 and all(size(text[:n]) > 5 for n in range(fits + 1, len(text) + 1))


def test_prefix_counts_without_spaces():
    counter = token_counts.PrefixCounter(tokenizer_file(token_counts.MODEL))
    for text in ("function(a,b){return a.length>b?this.value:null};" * 4, "今天天气很好，我们去公园散步。" * 6,
                 "a" * 90, "x" + "  " * 40 + "theinternationalisation" * 5 + "▁🙂é\n" * 9):
        table = counter.tables([text])[0]
        assert table.tolist() == [len(counter.pieces.encode(text[:n])) for n in range(len(text) + 1)]
        assert 0 < token_counts.longest_prefix(table, 10) < len(text)


def test_token_counts_of_documents(spark):
    values = texts()
    pieces = token_counts.PrefixCounter(tokenizer_file(token_counts.MODEL)).pieces
    for r in token_counts.prefix_tokens(frame(spark, values)).collect():
        assert (r.prefix_tokens[-1] if r.prefix_tokens else 0) == len(pieces.encode(values[r.doc_id] or ""))


def test_licence_expressions():
    assert licenses.evaluate("MIT") == ({"mit"}, True)
    assert licenses.evaluate("MIT AND GPL-3.0-only OR GPL-2.0") == ({"mit", "gpl"}, False)
    assert licenses.evaluate("(GPL-2.0+ WITH Classpath-exception-2.0 or MIT) and Apache-2.0 */") == ({"gpl", "mit", "apache"}, True)
    assert [licenses.evaluate(x) for x in ("", "MIT OR", "(MIT", "AND", "MIT) x")] == [None] * 5


def test_licence_scan(spark):
    values = ["The MIT\nLicense. mit-license MIT License", None, "", "permit license", "GNU General Public License",
              "// SPDX-License-Identifier: MIT OR Apache-2.0"]
    got = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, values)).collect()}
    assert got[0].places == [1, 3, 5] and got[0].base_labels == ["mit"]
    assert [got[i].labels for i in range(1, 6)] == [[], [], [], ["gpl"], ["apache", "mit"]]
    assert got[5].permissive and got[1].score == 0 and 0 < got[4].score < got[5].score <= 1


def test_id_blocks():
    rng = np.random.default_rng(3)
    for n in (0, 1, 4, 999, 1000, 2500):
        for ids in (rng.integers(0, id_coder.MAX_ID + 1, n), np.full(n, id_coder.MAX_ID), rng.integers(0, 3, n)):
            coded = id_coder.encode_blocks(ids, 1000)
            assert np.array_equal(id_coder.decode_blocks(coded), ids)
    data = coded["blocks"][0]["data"]
    coded["blocks"][0]["data"] = bytes([data[0] ^ 1]) + data[1:]  # damaged on purpose
    with pytest.raises(ValueError):
        id_coder.decode_blocks(coded)


def test_frequent_ids_take_few_bits():
    """Ids that nothing predicts take about as many bits as their frequencies allow."""
    ids = np.random.default_rng(5).zipf(1.2, 400_000) % 50_000
    coded = id_coder.encode_blocks(ids)
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    bits = 8 * sum(len(b["data"]) for b in coded["blocks"]) / len(ids)
    assert bits < 1.03 * -(share * np.log2(share)).sum()
    assert np.array_equal(id_coder.decode_blocks(coded), ids)


def test_parts_encode_like_whole_texts():
    encoder = token_files.IdEncoder(tokenizer_file(token_files.VOCABULARY), cache_parts=100)
    values = strange_texts(4, 800)
    for text, ids in zip(values, encoder.encode(values)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_known_words_are_not_encoded_again():
    encoder = token_files.IdEncoder(tokenizer_file(token_files.VOCABULARY))
    encoder.encode(["One déjà two, three.\nFour", " one four two\none"])
    n_known = len(encoder.known)
    text = "Four two three, one déjà.\none two\nFour, three"
    assert encoder.encode([text])[0].tolist() == encoder.library.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) == n_known


def test_ids_that_follow_from_others_take_few_bits():
    """What follows two ids is known in all blocks, also where a block meets them for the first time."""
    step = np.random.default_rng(6).integers(0, 40, (40, 40))
    ids = [0, 1]
    for i in range(60_000):
        ids.append(int(step[ids[-2], ids[-1]]) if i % 7 else i * 31 % 40)
    coded = id_coder.encode_blocks(np.array(ids), 100)
    assert 8 * sum(len(b["data"]) for b in coded["blocks"]) < 3 * len(ids)
    assert np.array_equal(id_coder.decode_blocks(coded), ids)


def test_token_file_round_trip(spark, tmp_path):
    values = texts()
    path = f"file://{tmp_path}/ids"
    token_files.write_token_file(frame(spark, values), path, chunk_ids=2000)
    library, start = token_files.IdEncoder(tokenizer_file(token_files.VOCABULARY)).library, 0
    for r in token_files.read_token_file(spark, path).orderBy("doc_id").collect():
        ids = np.array(library.encode(values[r.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, zlib.crc32(bytes(r.ids))) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_file_of_odd_rows(spark, tmp_path):
    """Repeated rows and ids all stay, NULL ids come first, and no rows make an empty file."""
    rows = [(2, "two"), (None, "none"), (1, "one one"), (2, "two"), (2, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    library = token_files.IdEncoder(tokenizer_file(token_files.VOCABULARY)).library
    token_files.write_token_file(docs, f"file://{tmp_path}/odd", chunk_ids=3)
    got = token_files.read_token_file(spark, f"file://{tmp_path}/odd").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 1, 2, 2, 2]
    key = lambda pair: (pair[0] or 0, pair[1])
    found = [(r.doc_id, np.frombuffer(bytes(r.ids), "<u4").tolist()) for r in got]
    assert sorted(found, key=key) == sorted(((i, library.encode(t or "").ids + [2]) for i, t in rows), key=key)
    assert [r.start for r in got] == np.cumsum([0] + [len(ids) for _, ids in found])[:-1].tolist()
    token_files.write_token_file(docs.limit(0), f"file://{tmp_path}/none")
    assert token_files.read_token_file(spark, f"file://{tmp_path}/none").count() == 0


def test_empty_tables(spark):
    docs = frame(spark, texts()).limit(0)
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert quality.quality_ledger(docs).count() == 0
    assert line_dedup.drop_common_lines(docs, line_dedup.index_lines(docs)).count() == 0
    assert decontamination.remove_benchmark(docs, items).count() == 0
    assert byte_bpe.round_trip_digests(docs).count() == 0
    assert token_counts.prefix_tokens(docs).count() == 0
    assert licenses.scan_licenses(docs).count() == 0
