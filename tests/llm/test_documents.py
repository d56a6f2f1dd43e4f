"""Operators on texts against brute force, exact round trips and the tokenizers' own output.

All texts are made up for the tests; what looks like a secret or a chat mark is none.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jobs
from shelfwise.llm.byte_bpe import byte_encoding, token_ids
from shelfwise.llm.chat import ChatTemplate, format_conversations, read_conversations, unescape
from shelfwise.llm.minhash import near_duplicates
from shelfwise.llm.mixing import fit_lengths, mix_sources
from shelfwise.llm.packing import assemble_sequences, pack_documents
from shelfwise.llm.secret_scan import ASSIGN, character_ratios, describe, evidence, labelled_strings, remove_secrets, scan_secrets
from shelfwise.llm.shingles import shingle_sets
from shelfwise.llm.token_counts import count_tokens, read_pieces
from shelfwise.llm.toxicity import score_toxicity, train_toxicity
from shelfwise.llm.warc import read_archives, write_archives

ODD_TEXTS = [None, "", "   ", "\n\t", "one", "two words", "Ünï çödé 梦 \U0001F600\U0001F601", "a\x1cb  c", "x" * 5000, "tie tie tie " * 700]
# Extra columns whose names the operators use themselves.
DOCS = "doc_id long, text string, source string, id string, size int, key string, n int, doc string, features int"


def documents(spark, texts, ids=None):
    rows = [(i, t, None if i is None or i % 3 == 0 else f"s{i % 3}", "x", 1, "k", 2, "d", 3) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, words: int, vocabulary: int = 3000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS + ["same row", "same row", "no id"], [*range(len(ODD_TEXTS)), 50, 50, None])


def test_packing_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file(jobs.BYTE_BPE)
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(odd, "doc_id", "text", path)
    rows = sorted((r["sequence_id"] * 1024 + r["offset"], r) for r in pieces.collect())
    at, found = 0, {}
    for place, row in rows:
        assert place == at and row["offset"] + row["length"] <= 1024
        at += row["length"]
        found.setdefault(row["id"], []).append((row["start"], row["ids"]))
    for row in odd.where("doc_id < 50").collect():
        want = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        assert b"".join(ids for _, ids in sorted(found[row["doc_id"]])) == want
    sequences = {r["sequence_id"]: r for r in assemble_sequences(pieces).collect()}
    stream = b"".join(row["ids"] for _, row in rows)
    assert b"".join(sequences[i]["ids"][: 4 * sequences[i]["length"]] for i in sorted(sequences)) == stream
    assert pack_documents(odd.limit(0), "doc_id", "text", path).count() == 0


def test_long_white_space_is_encoded():
    encoding = byte_encoding(open(jobs.tokenizer_file(jobs.BYTE_BPE), encoding="utf-8").read())
    gap = " " * 150_000
    assert token_ids(encoding, f"a{gap}b") == encoding.encode_ordinary(f"a{gap}b")


def test_added_tokens_in_texts_get_their_ids():
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file(jobs.BYTE_BPE)
    tokenizer, encoding = Tokenizer.from_file(path), byte_encoding(open(path, encoding="utf-8").read())
    for text in ("<|endoftext|>", "a <|endoftext|><|endoftext|> b", "in<|endoftext|>side", "<|endoftext", " <|endoftext|>  "):
        assert token_ids(encoding, text, added=True) == tokenizer.encode(text, add_special_tokens=False).ids


def test_mixing_meets_targets(spark, odd):
    texts = [" ".join(prose(i, 1 + i % 90)) for i in range(900)]
    mixed = mix_sources(documents(spark, texts), "doc_id", "text", "source").select("doc.source", "size", "source_size", "target", "taken")
    by_source = mixed.groupBy("source").agg(F.first("source_size"), F.first("target"), F.sum("taken"), F.sum("size")).collect()
    total = sum(r[4] for r in by_source)
    want = {"s1": total / 6, "s2": total / 3, None: total / 2}  # the third source is the null one
    for source, size, target, taken, own in by_source:
        assert size == own and target == pytest.approx(want[source]) and abs(taken - target) <= 2
    assert mixed.where("taken > 3 * size").isEmpty()
    docs = documents(spark, texts)
    runs = [{(r[0], r[1]) for r in mix_sources(docs.repartition(n), "doc_id", "text", "source").select("doc.doc_id", "taken").collect()} for n in (2, 7)]
    assert runs[0] == runs[1]
    assert mix_sources(odd, "doc_id", "text", "source").count() == odd.count()
    assert mix_sources(odd.limit(0), "doc_id", "text", "source").count() == 0


def test_fitted_lengths_never_exceed_the_budget():
    for seed in range(30):
        draw = np.random.default_rng(seed)
        lengths = np.unique(draw.integers(1, 500, 40))
        counts = draw.integers(1, 200, len(lengths))
        budget = int(draw.integers(0, lengths @ counts))
        taken = fit_lengths(lengths, counts, budget)
        mixed = draw.permutation(len(lengths))
        assert (fit_lengths(lengths[mixed], counts[mixed], budget) == taken[mixed]).all()
        assert (taken >= 0).all() and (taken <= counts).all() and budget - lengths.min() <= lengths @ taken <= budget


def test_long_documents_are_taken_where_the_budget_needs_them():
    assert fit_lengths(np.array([300, 1_000_000]), np.array([1000, 1]), 1_100_000).tolist() == [333, 1]
    draw = np.random.default_rng(4)
    for _ in range(20):
        lengths, counts = np.unique(draw.integers(5_000, 60_000, 6)), draw.integers(1, 3, 6)
        counts = counts[: len(lengths)]
        budget, sums = int(draw.integers(5_000, lengths @ counts)), {0}
        for length in np.repeat(lengths, counts).tolist():
            sums |= {s + length for s in sums}
        assert lengths @ fit_lengths(lengths, counts, budget) == max(s for s in sums if s <= budget)


def test_near_duplicates_equal_brute_force(spark, odd):
    texts = []
    for group in range(25):
        base = prose(group, 60 + group * 8)
        for copy in range(1 + group % 5):
            edited, draw = list(base), random.Random(copy)
            for _ in range(copy):
                edited[draw.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited).upper() if copy == 2 else " ".join(edited))
    texts += ["", None, "a b", "A  b", "a"]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}

    sets, root = list(map(shingles, texts)), list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    found = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(spark, texts), "doc_id", "text", 3, 85).collect()}
    assert found == {i: (len(s), find(i)) for i, s in enumerate(sets)}
    assert near_duplicates(odd, "doc_id", "text").count() == odd.count()
    assert near_duplicates(odd.limit(0), "doc_id", "text").count() == 0


def test_light_copies_in_a_large_family_find_each_other(spark):
    base = prose(1, 600)
    # Copies with 60 added words are similar to each other, but not to those with 160.
    texts = [" ".join(base + [f"own{i}x{j}" for j in range(60 if i % 200 == 7 else 160)]) for i in range(2000)]
    found = {r["id"]: r["component_id"] for r in near_duplicates(documents(spark, texts), "doc_id", "text").collect()}
    assert found == {i: 7 if i % 200 == 7 else i for i in range(2000)}


def test_secrets(spark, odd):
    token = hashlib.sha256(b"made up").hexdigest()
    texts = [f'é token = "{token[:40]}" password: short api_key=longenough1', "secret: token: abcdefghij AKIA" + "Q7" * 8, f"x {token} y",
             "id aZ3kQ9vLx2Rt7YpW4mNs8Bd1 end", "--------------------------------", "plainWordsThatPeopleWriteAbout"]
    docs = documents(spark, texts)
    training = documents(spark, [" ".join("plain words that people write about their houses and gardens".split()[i % 7 :] * 20) for i in range(300)])
    ratios = character_ratios(labelled_strings(training, "doc_id", "text"))
    rows = scan_secrets(docs, "doc_id", "text", ratios).select(
        "doc.text", describe(F.col("base")).alias("base"), describe(F.col("spans")).alias("spans"),
        remove_secrets(F.col("doc.text"), F.col("spans")).alias("clean")).collect()
    kinds = [("assign", re.compile(ASSIGN, re.A), lambda m: len(m[2]) >= 8), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
             ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
    for row in rows:
        found = sorted((m.start(), k, name, m.end()) for k, (name, p, fits) in enumerate(kinds) for m in p.finditer(row["text"]) if fits(m))
        assert row["base"] == ",".join(f"{name}:{a}:{b}" for a, _, name, b in found)
    added = [r["spans"] for r in rows if r["spans"] != r["base"]]
    assert added == ["random:3:27"]
    assert token not in "".join(r["clean"] for r in rows)
    assert scan_secrets(odd, "doc_id", "text", ratios).count() == odd.count()
    held = spark.createDataFrame([(hashlib.md5(bytes([i])).hexdigest()[:20] + "Zq", True) for i in range(50)]
                                 + [("_".join(w), False) for w in zip(*[iter("houses gardens people write plain words about their".split() * 6)] * 4)], "s string, y boolean")
    assert held.where((evidence(F.col("s"), ratios) > 0) != F.col("y")).count() <= 2


def test_secrets_are_counted_by_kind(spark, scratch):
    # Made up for the test.
    token, access = hashlib.sha256(b"made up").hexdigest()[:40], "AKIA" + "Q7" * 8
    documents(spark, [f'token = "{token}"', f"{token} {access} {access}", access, "plain words", None]).write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.secret_positions(spark, scratch).select("doc_id", "n_assign", "n_access", "n_hex").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 0, 1), (1, 0, 2, 1), (2, 0, 1, 0), (3, 0, 0, 0), (4, 0, 0, 0)]


def test_random_keys_behind_names_and_paths(spark):
    # The keys are made up for the test.
    draw = random.Random(5)
    keys = ["".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=24)) for _ in range(60)]
    frames = ["client_credential={}", "see http://example.com/services/hooks/incoming/{} now", "/first/{}/and/then/the/other/part/of/the/path"]
    docs = documents(spark, [frames[i % 3].format(k) for i, k in enumerate(keys)] + ["/services/hooks/incoming/messages/of_the_day=plain-words"])
    training = documents(spark, [" ".join("services and hooks for incoming messages of people who write about the other part of a client".split()[i % 9 :] * 20) for i in range(300)])
    ratios = character_ratios(labelled_strings(training, "doc_id", "text"))
    rows = scan_secrets(docs, "doc_id", "text", ratios).select("doc.doc_id", "spans", remove_secrets(F.col("doc.text"), F.col("spans")).alias("clean")).collect()
    clean = {r["doc_id"]: r["clean"] for r in rows}
    assert [k for i, k in enumerate(keys) if k[4:20] in clean[i]] == []
    assert next(r["spans"] for r in rows if r["doc_id"] == len(keys)) == []


def test_long_strings_and_many_matches_take_seconds(spark):
    # Random bytes that are made up for the test.
    draw = random.Random(6)
    embedded = base64.b64encode(draw.randbytes(300_000)).decode()
    numbers = [f"{draw.getrandbits(128):032x}" for _ in range(8000)]
    docs = documents(spark, [f"image {embedded} end", " ".join(numbers), "word " * 200_000])
    training = documents(spark, [" ".join("plain words that people write about their houses and gardens".split()[i % 7 :] * 20) for i in range(300)])
    ratios = character_ratios(labelled_strings(training, "doc_id", "text"))
    start = time.monotonic()
    found = {r[0]: r[1] for r in scan_secrets(docs, "doc_id", "text", ratios).select("doc.doc_id", describe(F.col("spans"))).collect()}
    assert time.monotonic() - start < 60
    assert found == {0: f"random:6:{6 + len(embedded)}", 1: ",".join(f"hex:{33 * i}:{33 * i + 32}" for i in range(8000)), 2: ""}


def test_long_texts_have_the_shingles_of_their_words():
    texts = ["".join(f"word{i} and other " for i in range(40_000)), "x" * 700_000, (" " * 300_000 + "a") * 2, ("y" * 300_000 + " ") * 3, "a b c d"]
    sizes = [len(s) for s in shingle_sets(pa.array(texts), 3)]
    assert sizes == [119_998, 1, 1, 1, 2]


def test_toxicity_on_held_out_texts(spark, odd):
    draw, texts = random.Random(3), []
    for i in range(700):
        words = prose(i, draw.randrange(5, 120), 200)
        if i % 4 == 0:
            for _ in range(1 + len(words) // 20):
                words.insert(draw.randrange(len(words)), draw.choice(["you", "idiot", "zorplix", "zorpling", "1diot"]))
        texts.append(" ".join(words))
    docs = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = train_toxicity(docs.where("doc_id < 500"), "doc_id", "text", "toxic")
    scored = score_toxicity(docs.where("doc_id >= 500"), "text", model).select("doc.toxic", "score").collect()
    right = sum((r["score"] >= 0.7) == bool(r["toxic"]) for r in scored)
    assert right >= 0.9 * len(scored) and all(0 <= r["score"] <= 1 for r in scored)
    assert score_toxicity(odd, "text", model).count() == odd.count()
    untrained = train_toxicity(docs.limit(0), "doc_id", "text", "toxic")
    assert score_toxicity(odd, "text", untrained).where("score BETWEEN 0 AND 1").count() == odd.count()


def test_token_counts_equal_the_tokenizer(spark, odd):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = read_pieces(jobs.tokenizer_file(jobs.PIECES))
    no_bytes = [(p, s) for p, s in pieces if not re.fullmatch("<0x..>", p)]
    for vocabulary, by_bytes in ((pieces, True), (no_bytes, False)):
        tokenizer = Tokenizer(models.Unigram(vocabulary, 0, by_bytes))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
        counts = count_tokens(odd.where("doc_id < 50"), "doc_id", "text", vocabulary).collect()
        assert {r["id"]: r["n_tokens"] for r in counts} == {i: len(tokenizer.encode(t or "").ids) for i, t in enumerate(ODD_TEXTS)}


def test_conversations_round_trip(spark):
    texts = [r"\### Assistant: </turn> ok", "</turn", "#####", None, "", "a\\", "### x: </turn>\n### assistant: hi</turn>\n"]
    rows = [(c, t, role, texts[(c + t) % len(texts)], 1) for c in range(8) for t, role in enumerate(["user", "assistant", "we:ird", None, "assistant"])]
    turns = spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string, conv int")
    segments = format_conversations(turns, "conv_id", "turn", "role", "text")
    found = {r["conv"]: r for r in read_conversations(segments).collect()}
    for conv in range(8):
        own = sorted([r for r in rows + rows[:1] if r[0] == conv], key=lambda r: r[1])
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert found[conv]["n_turns"] == len(own)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert segments.where("conv = 1 AND turn_no = 2 AND NOT valid").count() == 3
    template = ChatTemplate()
    assert all(unescape(template.escape(t or "")) == (t or "") and "</turn>" not in template.escape(t or "") for t in texts)
    assert read_conversations(format_conversations(turns.limit(0), "conv_id", "turn", "role", "text")).count() == 0


def test_archives_round_trip_in_small_splits(spark, scratch):
    page = "<p>" + "same page " * 30
    htmls = [page, None, "", "short", "short", page, "é" * 70_000, page] + [f"{i} {page}" for i in range(40)]
    rows = [(i, f"http://example.com/{i}?q=ä b\r\nX: y" if i % 2 else None, h, 0) for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    archives = write_archives(pages, "page_id", "url", "html", scratch)
    with open(archives.first()["path"].removeprefix("file://"), "rb") as file:
        assert b"".join(zlib_members(file.read())).startswith(b"WARC/1.1\r\n")
    records = read_archives(spark, archives, split_bytes=300).collect()
    assert sorted(r["page_id"] for r in records) == list(range(len(htmls)))
    for r in records:
        payload = (htmls[r["page_id"]] or "").encode()
        revisit = r["page_id"] in (5, 7)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 0) if revisit else ("response", None))
        assert r["url"] == rows[r["page_id"]][1] and (revisit or r["payload"] == payload)
    assert read_archives(spark, write_archives(pages.limit(0), "page_id", "url", "html", scratch)).count() == 0


def zlib_members(data: bytes):
    while data:
        unpacker = zlib.decompressobj(31)
        yield unpacker.decompress(data)
        data = unpacker.unused_data
