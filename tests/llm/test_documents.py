"""Document operators against brute-force versions, round trips and held-out labels."""

import collections
import itertools
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagelens.llm import mixing, near_duplicates, packing, personal_data, quality_ranking, quality_rules, token_files
from usagelens.llm.tokens import WordEncoder, tokenizer_spec

LARGE = 2**60 + 1  # no float holds it
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", "   \n\n ", "word", "two words", "a  b\n\nc \n d\te", "x" * 50_000, "same line\nsame line\nsame line", "\0 \u2028 é e\u0301"]


def sentence(r, n):
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented words, with edited copies, exact copies and junk."""
    r = random.Random(1)
    texts = list(ODD)
    for _ in range(40):
        words = sentence(r, r.randint(60, 200)).split()
        texts.append(" ".join(words))
        for edits in (1, 2, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
        texts.append(" ".join(words).upper())
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("clash")).withColumn("a.b", F.lit(1)).cache()


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_statistics_equal_brute_force(docs):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for doc_id, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        times = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) for j in range(3) if times[tuple(words[k:k + 3])] > 1}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert len(got) == docs.count()


def test_junk_is_an_outlier(spark):
    r = random.Random(2)
    rows = [(k, sentence(r, 120), "en", "s", 0) for k in range(300)]
    rows += [(1000 + k, sentence(r, 120).replace(" ", "*** "), "en", "s", 0) for k in range(40)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(row.kept == (row.doc_id < 1000) for row in judged)


def test_junk_is_an_outlier_where_it_is_two_fifths_of_a_source(spark):
    r = random.Random(3)
    rows = [(k, sentence(r, 120), "en", "s", 0) for k in range(300)]
    for k in range(200):  # made-up junk: some of the words end in signs
        words = [w + "***" * (r.random() < 0.5) for w in sentence(r, 120).split()]
        rows.append((1000 + k, " ".join(words), "en", "s", 0))
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(row.kept == (row.doc_id < 1000) for row in judged)


def test_personal_data():
    # Made up for the test: addresses, numbers and accounts of nobody.
    text = "mail a.b@c.d.example, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111, +1 (555) 010-9999"
    text += " account DE89 3704 0044 0532 0130 00 and call 555-010-1234, but 555-010-1234-1"
    found = {s.kind: text[s.start:s.end] for s in personal_data.find_spans(text)}
    assert found == {
        "email": "a.b@c.d.example", "ip": "10.0.0.255", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999",
        "iban": "DE89 3704 0044 0532 0130 00", "local_phone": "555-010-1234",
    }
    assert "555" not in personal_data.redacted(text[:text.index(", but")], personal_data.find_spans(text[:text.index(", but")]))


def test_certain_kinds_equal_their_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    r = random.Random(4)
    for _ in range(4000):
        text = "".join(r.choice("a1.@-9 +2") for _ in range(40))
        spans = personal_data.find_spans(text)
        assert [(s.start, s.end) for s in spans if s.kind == "email"] == [m.span() for m in email.finditer(text)]
        valid = [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(s.start, s.end) for s in spans if s.kind == "ip"] == valid


def test_redaction_keeps_rows_and_columns(docs):
    out = personal_data.redact_documents(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert texts_of(out) == texts_of(docs)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    sets = {k: shingles(t) for k, t in texts_of(docs).items()}
    component = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {k: low if c == high else c for k, c in component.items()}
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == component
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}
    kept = near_duplicates.first_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(component.values()))


def test_copies_without_a_doc_id_leave_the_others_linked(spark):
    r = random.Random(7)
    text = sentence(r, 100)
    large = 2**60 + 1  # no float holds it
    rows = [(None, text), (large, text), (large + 1, text), (large + 2, text + " more"), (None, text), (5, sentence(r, 100))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    got = collections.Counter((row.doc_id, row.component_id) for row in near_duplicates.near_duplicate_classes(table).collect())
    assert got == {(None, None): 2, (large, large): 1, (large + 1, large): 1, (large + 2, large): 1, (5, 5): 1}
    kept = near_duplicates.first_of_each_class(table).collect()
    assert collections.Counter(row.doc_id for row in kept) == {None: 2, large: 1, 5: 1}


def library_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoder_equals_the_library():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, library = WordEncoder(tokenizer_spec(name), keep=20), library_tokenizer(name)
        texts = [t or "" for t in ODD] + ["it's 'll done...", "<|endoftext|> a", " lead", "trail ", "Ä ö,ü 12 3"]
        texts += ["one<|endoftext|>\n two <|startoftext|>", "<|ENDOFTEXT|> <|end"]
        for text, ids in zip(texts * 2, encoder.encode(texts * 2), strict=True):
            assert memoryview(ids).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoder_remembers_little_between_tasks():
    encoder = WordEncoder(tokenizer_spec("byte_bpe_50k.json"), keep=800)
    text = " ".join("word" + a + b for a in "abcdefghijklmnopq" for b in "abcdefghijklmnopq")
    ids = list(encoder.encode([text]))
    encoder.forget()
    assert 0 < len(encoder.known) <= 100
    assert list(encoder.encode([text])) == ids


def test_words_with_accents_are_encoded_in_one_step(monkeypatch):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, library = WordEncoder(tokenizer_spec(name)), library_tokenizer(name)
        list(encoder.encode(["é à É ß ü, ж."]))  # letters and signs are learned
        monkeypatch.setattr(encoder, "_joined", None)
        text = "été ÉéàÉ\nüß, жж."
        (ids,) = encoder.encode([text])
        assert memoryview(ids).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids


def test_added_tokens_in_texts_have_one_id():
    for name, end in (("byte_bpe_50k.json", 50256), ("word_bpe_49k.json", 49407)):
        assert list(WordEncoder(tokenizer_spec(name)).encode(["<|endoftext|>"])) == [end.to_bytes(4, "little")]


def test_token_files_round_trip(docs):
    spec, library = tokenizer_spec("byte_bpe_50k.json"), library_tokenizer("byte_bpe_50k.json")
    path = token_files.shared_folder(docs.sparkSession, "round-trip")
    token_files.write_token_files(docs, path, spec, end_id=2)
    got = {r.doc_id: r for r in token_files.read_token_files(docs.sparkSession, path, with_ids=True).collect()}
    start = 0
    for doc_id, text in sorted(texts_of(docs).items()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids) == (start, len(ids), ids)
        assert got[doc_id].ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_token_files_keep_null_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    rows = [(None, "no id")] * 3 + [(LARGE, "large"), (LARGE + 1, "larger")] + [(7, "again and again")] * 3200
    got = token_files.store_and_read(spark.createDataFrame(rows, "doc_id bigint, text string"), tokenizer_spec("byte_bpe_50k.json")).collect()
    assert collections.Counter(r.doc_id for r in got) == {None: 3, LARGE: 1, LARGE + 1: 1, 7: 3200}
    got.sort(key=lambda r: r.start)
    assert [r.start for r in got] == [0, *itertools.accumulate(r.n_tokens for r in got[:-1])]
    assert [r.doc_id for r in got] == [None] * 3 + [7] * 3200 + [LARGE, LARGE + 1]


def test_pieces_equal_the_librarys_ids(docs):
    library, large = library_tokenizer("word_bpe_49k.json"), docs.limit(1).withColumn("doc_id", F.lit(LARGE))
    table = docs.unionByName(large).unionByName(large.withColumn("doc_id", F.lit(None).cast("bigint")))
    want = collections.Counter()
    for row in table.select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 300)):
            own = ids[start:start + 300]
            want[row.doc_id, piece, start, len(own), zlib.crc32(struct.pack(f"<{len(own)}I", *own))] += 1
    packed = packing.pack_documents(table, tokenizer_spec("word_bpe_49k.json"), capacity=300).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want


def test_sequences_hold_every_piece_once(docs):
    packed = packing.pack_documents(docs, tokenizer_spec("word_bpe_49k.json"), capacity=300).collect()
    sequences = collections.defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(places)))
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 300
    assert {r.doc_id for r in packed} == set(texts_of(docs))
    assert len(sequences) <= 1.01 * packing.least_bins([r.length for r in packed], 300) + 1


def test_bound_never_exceeds_the_best_packing():
    r = random.Random(5)
    for _ in range(300):
        lengths = [r.randint(1, 20) for _ in range(r.randint(1, 7))]
        bins = packing.best_fit_decreasing(lengths, 20)
        best = next(
            n for n in range(1, len(lengths) + 1)
            if any(all(sum(x for x, b in zip(lengths, c) if b == k) <= 20 for k in range(n)) for c in itertools.product(range(n), repeat=len(lengths)))
        ) if len(lengths) <= 5 else max(bins) + 1
        assert packing.least_bins(lengths, 20) <= best <= max(bins) + 1


def test_shortage_goes_to_siblings_first(spark):
    rows = [("x", "a", 10), ("x", "b", 1000), ("y", "a", 1000)]
    leaves = spark.createDataFrame(rows, "domain string, source string, available bigint")
    budgets = mixing.leaf_budgets(leaves, ["domain", "source"], {}, 400, 1).collect()
    assert {(r.domain, r.source): round(r.budget) for r in budgets} == {("x", "a"): 10, ("x", "b"): 190, ("y", "a"): 200}


def test_texts_without_spaces_count_by_their_length(spark):
    texts = [None, "", "two words", "\u6f22\u5b57" * 50, "\u0e44\u0e17\u0e22" * 10]
    table = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert [r.n for r in table.select(mixing.word_count().alias("n")).collect()] == [1, 1, 2, 101, 31]


def test_mix_repeats_small_sources_and_keeps_columns(spark):
    rows = [(k, "one two three four", "en", "big" if k >= 100 else "small", 0) for k in range(1000)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("a.b", F.lit(1)).withColumn("tokens", F.lit("clash"))
    mixed = mixing.mix(table, {"lang": "lang", "source": "source"}, {}, share=0.5, max_epochs=2)
    assert mixed.columns == [*table.columns, "epoch"]
    taken = collections.Counter((r.source, r.epoch) for r in mixed.collect())
    assert taken == {("small", 0): 100, ("small", 1): 100, ("big", 0): 300}


def test_scores_agree_with_held_out_labels(spark):
    r = random.Random(6)
    rows = [(k, sentence(r, 50) if k % 4 else sentence(r, 50).upper().replace(" ", "!! "), None, None, 0) for k in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = table.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scores = quality_ranking.score_documents(table, labels.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert sum((s.score >= 0.5) == (s.doc_id % 4 != 0) for s in scores) >= 0.97 * len(scores)
    assert {s.score for s in quality_ranking.score_documents(table, labels.limit(0)).collect()} == {0.5}
    no_ids = table.limit(2).withColumn("doc_id", F.when(F.col("doc_id") == 0, LARGE))
    assert {s.doc_id for s in quality_ranking.score_documents(no_ids, labels).collect()} == {None, LARGE}


def test_all_labelled_documents_count_in_the_model(spark, monkeypatch):
    monkeypatch.setattr(quality_ranking, "GROUP", 50)
    width = len(quality_ranking.text_features(""))
    # Few are bad, and one in ten labels is wrong.
    rows = [(str(k), [float(k % 100)] + [0.0] * (width - 1), k % 100 >= 5 and k % 10 != 7) for k in range(1000)]
    labelled = spark.createDataFrame(rows, "doc_id string, features array<float>, good boolean")
    model = quality_ranking.fit(labelled)
    scores = model.score(np.array([features for _, features, _ in rows]))
    assert model.centre[0] == pytest.approx(49.5)
    assert abs((scores < 0.5).sum() - sum(not good for *_, good in rows)) <= 10  # ten documents share each value
    rare = labelled.withColumn("good", F.col("doc_id") != "3")
    assert np.abs(quality_ranking.fit(rare).weights).max() > 0


def test_empty_tables(docs):
    none = docs.limit(0)
    spec = tokenizer_spec("word_bpe_49k.json")
    results = [
        quality_rules.judge_documents(none), personal_data.find_personal_data(none), near_duplicates.near_duplicate_classes(none),
        packing.pack_documents(none, spec), token_files.store_and_read(none, spec),
        mixing.mix(none, {"source": "source"}, {}), quality_ranking.score_documents(none, none.withColumn("quality", F.lit(1))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
