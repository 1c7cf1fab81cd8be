"""Each corpus operator against a plain version of itself, on made-up texts and odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderflow.llm import (
    decontamination,
    jaccard,
    jobs,
    language_id,
    license_scan,
    line_cleaning,
    mixing,
    quality_rules,
    repeated_text,
    token_counts,
    token_files,
)

SCHEMA = "doc_id bigint, text string, n_words string, block string, label string, lang string"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("ran", "sel", "tor", "vim", "zen", "é")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented documents: plain ones, exact and near copies, and odd texts."""
    rng = random.Random(5)
    out: dict[int, str | None] = {k: "\n".join(sentence(rng, rng.randint(8, 20)) for _ in range(8)) for k in range(40)}
    out |= {100 + k: out[k] for k in range(5)}
    for k in range(30):
        words = out[7].split(" ")
        words[rng.randrange(len(words))] = f"edit{k % 11}"
        out[200 + k] = " ".join(words)
    odd = [None, "", " \n ", "a b", "A  b", "cc\nby CC-BY. all rights reserved", "x y z x y z x y z", "é<É|x", "General  Public, LICENSE cc",
           "w " * 30_000, " lead and  double\n\nspace ", "a a a a a a a a", "||| *** !!!"]
    return out | {300 + k: t for k, t in enumerate(odd)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, "x", "x", "x", None) for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_documents_match_all_pairs(texts, documents, nothing):
    sets = {}
    for k, t in texts.items():
        w = spaced(lower(t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(documents).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}
    assert jaccard.similar_documents(nothing).count() == 0


def test_sketches_discard_unlike_pairs_only(spark):
    rng = np.random.default_rng(3)
    sets, pairs = {}, []
    for k, size in enumerate((1, 5, 64, 65, 500, 1030, 5000)):
        own = rng.integers(0, 1 << 63, size, np.uint64)
        edited = own[: size - size // 6]  # its similarity is at least 80%
        sets |= {3 * k: own, 3 * k + 1: edited, 3 * k + 2: rng.integers(0, 1 << 63, size, np.uint64)}
        pairs += [(3 * k, 3 * k + 1), (3 * k + 2, 3 * k)]
    sketches = spark.createDataFrame([(k, len(v), jaccard._sketch(v).tolist()) for k, v in sets.items()], "node bigint, size bigint, sketch array<bigint>")
    kept = {tuple(r) for r in jaccard._alike(spark.createDataFrame(pairs, "a bigint, b bigint"), sketches, 80).collect()}
    assert kept >= {p for p in pairs if p[0] < p[1]}
    assert not kept & {p for p in pairs if p[0] > p[1] and len(sets[p[0]]) >= 64}


def test_line_measures_match_plain_counts(texts, documents, nothing):
    for r in line_cleaning.line_report(documents).collect():
        w, t = spaced(texts[r.doc_id]), texts[r.doc_id] or ""
        seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in t.split("\n") if spaced(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (r.kept and r.base_failed)
    kept = line_cleaning.clean_documents(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(40))
    assert line_cleaning.clean_documents(nothing).count() == 0


def test_license_phrases_match_plain_search(texts, documents, nothing):
    for r in license_scan.scan_licenses(documents).collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r.doc_id]))
        at, labels = [], set()
        for phrase, label in license_scan.PHRASES.items():
            own = phrase.split()
            places = [i for i in range(len(w)) if w[i : i + len(own)] == own]
            at += places
            labels |= {label} if places else set()
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert license_scan.scan_licenses(nothing).count() == 0


def test_blocks_with_too_few_words_after_a_shared_one_are_not_compared(spark):
    rows = [(1, "ant asp oak"), (2, "oak elm fir"), (3, "oak elm fir"), (4, "elm fir"), (5, "elm fir")]
    docs, templates = spark.createDataFrame(rows, "doc_id bigint, text string"), [("insects", "ant asp bee", 100), ("trees", "oak elm fir", 100)]
    for found in (license_scan.possible_pairs(docs, templates), license_scan.matching_blocks(docs, templates)):
        assert sorted((r.doc_id, r.label) for r in found.collect()) == [(2, "trees"), (3, "trees")]


def test_token_files_round_trip(spark, texts, documents, nothing, scratch):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    token_files.write_token_files(documents, jobs.tokenizer_file(), f"{scratch}/tokens")
    got = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_digests(spark, f"{scratch}/tokens").collect()}
    at = 0
    for k in sorted(texts):
        ids = [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        assert got[k] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    token_files.write_token_files(nothing, jobs.tokenizer_file(), f"{scratch}/none")
    assert token_files.read_token_digests(spark, f"{scratch}/none").count() == 0


def test_a_damaged_block_is_noticed():
    ids = np.random.default_rng(1).integers(0, 900, 3 * token_files.BLOCK + 7).astype(np.uint32)
    shard = token_files._shard(0, 0, [([1], np.array([len(ids)]), ids)]).to_pylist()[0]
    assert np.array_equal(token_files.shard_ids(shard), ids)
    shard["blocks"][1] = shard["blocks"][1][:50] + b"\0\0\0\0" + shard["blocks"][1][54:]  # corrupted on purpose
    with pytest.raises(token_files.DamagedBlock, match="block 1"):
        token_files.shard_ids(shard)


def test_edited_trees_match_encoding_afresh(monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 6)
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        encoder = token_counts.WordEncoder(file.read())
    rng = random.Random(2)
    for _ in range(400):
        text = "".join(rng.choice(["ab ", "c", " ", "\n", "d e ", "xyz ", "1"]) for _ in range(rng.randint(0, 40)))
        leaves = token_counts.leaf_texts(text)
        tree = token_counts.sum_tree(encoder.encode(leaves)[1])
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 4)))
        edits = [(a, b, rng.choice(["", "Q", " ", " r s", "\n"])) for a, b in zip(cuts[::2], cuts[1::2])]
        token_counts.edit_tree(encoder, text, [len(x) for x in leaves], tree, edits)
        for a, b, new in reversed(edits):
            text = text[:a] + new + text[b:]
        assert tree[1] == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_redacted_counts(spark, nothing):
    # The address, number and key are made up for this test.
    rows = [(1, "write to some.one@example.org or 10.20.30.40 now"), (2, "nothing to hide 12"), (3, None), (3, None), (4, "id 4111111111111111")]
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())

    def count(text: str | None) -> int:
        return len(tokenizer.encode(text or "", add_special_tokens=False).ids)

    got = token_counts.counts_after_redaction(spark.createDataFrame(rows, "doc_id bigint, text string"), jobs.tokenizer_file()).collect()
    want = [(k, count(t), len(token_counts.PRIVATE.findall(t or "")), count(token_counts.PRIVATE.sub(token_counts.REPLACEMENT, t or ""))) for k, t in rows]
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    assert token_counts.counts_after_redaction(nothing, jobs.tokenizer_file()).count() == 0


def test_leaks_are_the_documents_that_hold_an_item(spark, texts, documents, nothing):
    rng = random.Random(9)
    items = [(k, f"{sentence(rng, 12)} {sentence(rng, 9)}") for k in range(20)] + [(90, None), (91, "")]
    leaky = spark.createDataFrame([(500, f"{texts[3]} {re.sub('[a-z]+', lambda m: m[0].upper(), items[4][1])} {texts[4]}"), (501, items[7][1])], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_leaks(documents.select("doc_id", "text").union(leaky), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(500, 4), (501, 7)}
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.without_leaks(documents, benchmark.limit(0)).count() == documents.count()


def test_repeated_passages_are_cut_from_later_documents(spark, texts, nothing):
    passage = texts[1][: texts[1].index("\n", 300)]
    rows = [(1, f"{texts[2]}\n{passage}\nEnd."), (2, f"{texts[3]} {passage} {texts[4]}"), (3, texts[5]), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    report = repeated_text.removal_report(docs).collect()
    assert [r.doc_id for r in report] == [2]
    cut = {r.doc_id: r.text for r in repeated_text.without_repeats(docs).collect()}
    assert cut == dict(rows) | {2: f"{texts[3]} {texts[4]}"}
    assert repeated_text.removal_report(nothing).count() == 0


def test_repeated_passages_may_begin_and_end_inside_sentences(spark):
    rng = random.Random(4)
    first, middle, last = (sentence(rng, n) for n in (25, 7, 25))
    head, tail = " ".join(first.split()[-14:]), " ".join(last.split()[:14])
    rows = [(1, f"{first} {middle} {last}"), (2, f"Été new {head} {middle} {tail} other end."), (3, f"Été {middle} new")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    report = repeated_text.removal_report(docs).collect()
    assert [(r.doc_id, r.n_words, r.passages[0].kept_in) for r in report] == [(2, 35, 1)]
    cut = {r.doc_id: r.text for r in repeated_text.without_repeats(docs).collect()}
    assert cut == dict(rows) | {2: "Été new other end."}


def test_held_out_accuracy(spark, data_root, documents, nothing):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    truth = {r.doc_id: r.lang for r in docs.collect()}
    found = [r for r in language_id.identify_languages(docs).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.98 * len(found)
    good = {r.doc_id: r.quality for r in labels.collect()}
    found = [r for r in quality_rules.score_quality(docs, labels).collect() if r.held_out and r.doc_id in good]
    assert sum(r.predicted == good[r.doc_id] for r in found) >= 0.93 * len(found)
    assert {r.lang_pred for r in language_id.identify_languages(documents).collect()} == {"und"}
    assert language_id.identify_languages(nothing).count() == quality_rules.score_quality(nothing, labels.limit(0)).count() == 0


def test_rates_meet_their_targets(spark, data_root, nothing):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = mixing.document_rates(docs, mixing.labelled_domains(labels), mixing.TARGETS).collect()
    p, n, rate = (np.array([r[k] for r in rows]) for k in ("posteriors", "n_tokens", "rate"))
    present, now = n @ p, (n * rate) @ p
    assert (rate >= 0).all() and np.abs(now / present - list(mixing.TARGETS.values())).max() < 0.1
    assert mixing.document_rates(nothing, mixing.labelled_domains(labels), mixing.TARGETS).count() == 0


def test_mixed_documents_meet_the_targets(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    domains = mixing.labelled_domains(labels)
    rates = {r.doc_id: r for r in mixing.document_rates(docs, domains, mixing.TARGETS).collect()}
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs, domains, mixing.TARGETS).select("doc_id").collect())
    p, n = (np.array([r[k] for r in rates.values()]) for k in ("posteriors", "n_tokens"))
    kept = n * np.array([copies[k] for k in rates])
    assert np.abs(kept @ p / (n @ p) - list(mixing.TARGETS.values())).max() < 0.1
    assert all(copies[k] == 1 for k, r in rates.items() if abs(r.rate - 1) < 0.04)


def test_texts_encode_as_they_do_whole():
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        encoder = token_counts.WordEncoder(file.read())
    rng = random.Random(3)
    parts = ["a", "the", " ", " ", "\n", "\t", ".", "'s", "1", "é", "\x1c", "\xa0", "\r\n", "<|endoftext|>", "\0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    ids, sizes = encoder.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert own.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
