"""Quality rules, phrases and token alignment against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jobs
from shelfwise.llm.collocations import PhraseTrie, collocations
from shelfwise.llm.quality_rules import MOST_LOST, apply_rules, binomial_tail, certified_cutoffs, measure_texts, repeated_words
from shelfwise.llm.token_alignment import align, align_tokens, read_tokenizers

ODD_TEXTS = [None, "", " ", "\n\t a\x00b", "a\x1cb  c", "one", "<|endoftext|> <s> </s>", "▁mark", "hello▁ world", "Ünï çödé 梦 \U0001F600\U0001F601",
             "x" * 5000, "Tie. tie, tie! " * 300, "long " * 60_000]


def rows_of(spark, texts, groups):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i if i % 50 else None, t, g, 1, "s", 2) for i, (t, g) in enumerate(zip(texts, groups))],
                                 "doc_id long, text string, lang string, n int, stratum string, id int").repartition(5)


def text_measures(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_text_measures_equal_brute_force(spark):
    draw = random.Random(2)
    texts = ODD_TEXTS[:-1] + ["".join(draw.choice(["a b", "c ", "d#", " e\n", "\x0b", "A| ", "\n"]) for _ in range(draw.randrange(300))) for _ in range(200)]
    found = measure_texts(rows_of(spark, texts, texts).withColumn("doc_id", F.hash("text")), "doc_id", "text", "lang")
    got = Counter(tuple(r) for r in found.select("stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    assert got == Counter((t or "", *text_measures(t)) for t in texts)
    assert repeated_words([b"a"] * 5) == 0 and repeated_words([b"a"] * 6) == 6


def test_binomial_tail_is_exact():
    for successes, trials, chance in ((0, 10, 0.3), (3, 90, 0.05), (40, 1000, 0.05), (4, 80, 0.05), (70, 80, 0.05)):
        exact = sum(math.comb(trials, k) * chance**k * (1 - chance) ** (trials - k) for k in range(successes + 1))
        assert binomial_tail(successes, trials, chance) == pytest.approx(exact if successes < trials * chance else 1.0)


def test_rules_reject_junk_and_few_good_texts(spark):
    draw = random.Random(7)
    plain = lambda: " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(draw.randrange(30, 90)))
    texts = [plain() if i % 5 else re.sub(" ", "### ", plain()) for i in range(4000)]
    groups = ["few" if i < 40 else ("en", None)[i % 2] for i in range(4000)]
    docs = rows_of(spark, texts, groups).withColumn("doc_id", F.xxhash64("text"))
    measured = measure_texts(docs, "doc_id", "text", "lang")
    labels = docs.select(F.col("doc_id").alias("id"), (~F.col("text").contains("#")).cast("int").alias("good"))
    known = measured.join(labels, "id")
    cutoffs = certified_cutoffs(known.where("id % 2 = 0"))
    assert {r["stratum"] for r in cutoffs.collect()} == {"", "en"}  # too few texts prove nothing
    judged = apply_rules(known.where("id % 2 <> 0"), cutoffs).groupBy("stratum", "good").agg(F.avg(F.col("kept").cast("int"))).collect()
    for stratum, good, kept in judged:
        assert kept == 1 if stratum == "few" else kept >= 1 - MOST_LOST if good else kept == 0
    nothing = certified_cutoffs(known.limit(0))
    assert apply_rules(measured, nothing).where("kept = base_failed").isEmpty() and apply_rules(measured.limit(0), cutoffs).isEmpty()


def brute_collocations(texts, groups, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, group in zip(texts, groups):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[group or "und"] += len(words)
            counts[group or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for group, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k] for q, a in phrases.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= f[q[i : i + k]]}
        cut = lambda p, k: (1000 * f[p] * total[group] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
        scored = sorted((-s, -f[p], " ".join(p).encode(), l, r) for p in phrases.keys() - inside for s, _, l, r in [min(cut(p, k) for k in range(1, len(p)))])
        found += [(group, i, p.decode(), -a, l, r, total[group], -s) for i, (s, a, p, l, r) in enumerate(scored[:top], 1)]
    return sorted(found)


def test_collocations_equal_brute_force(spark):
    draw = random.Random(1)
    common = ["the", "Of", "and", "a", "in", "Ünï", "x\x01", "San  Francisco\tBay area now"]
    words = lambda: draw.choices(common + [f"w{i}" for i in range(60)], [30, 20, 20, 15, 15, 4, 4, 4] + [1] * 60, k=draw.randrange(80))
    texts = ODD_TEXTS + ["".join(w + draw.choice([" ", " ", " ", ", ", "\n", "."]) for w in words()) for _ in range(400)]
    groups = [draw.choice(["en", "de", None]) for _ in texts]
    docs = rows_of(spark, texts, groups)
    for least, held in ((3, 400_000), (3, 500), (10, 50)):
        assert sorted(map(tuple, collocations(docs, "text", "lang", 300, least, held).collect())) == brute_collocations(texts, groups, least, 300)
    assert collocations(docs.limit(0), "text", "lang").isEmpty()


def test_full_containers_burst_without_losing_counts():
    draw, trie, want = random.Random(3), PhraseTrie(burst=3), Counter()
    for _ in range(3000):
        window = b"".join(draw.choice([b"aaaa", b"bbbb", b"cccc"]) for _ in range(draw.randrange(3, 6)))
        trie.add([window])
        want[window] += 1
    assert trie.size == len(want)
    runs = [*trie.spill(len(want) // 2), *trie.spill(0)]
    assert Counter({beginning + rest: n for beginning, run in runs for rest, n in run}) == want
    assert trie.size == 0 and all(run == sorted(run) for _, run in runs)


def brute_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    bytewise, pieces = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_BPE)), SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECES))
    bytewise.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = dict(zip(map(chr, [*printable, *range(256, 324)]), [*printable, *(b for b in range(256) if b not in printable)]))
    aligned = []
    for text in texts:
        a, b = bytewise.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text or "")
        spelt = [[bytes(letters[c] for c in bytewise.id_to_token(i)) for i in a],
                 [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelt):
            aligned.append(None)
            continue
        owner = [[n for n, token in enumerate(s) for _ in token] for s in spelt]
        cuts = [0, *sorted(set(accumulate(map(len, spelt[0]))) & set(accumulate(map(len, spelt[1]))))]
        groups = ["|".join(",".join(str(ids[n]) for n in sorted(set(own[x:y]))) for ids, own in zip((a, b), owner)) for x, y in zip(cuts, cuts[1:])]
        aligned.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in sorted(set(zip(*owner)))]))
    counts = Counter(link for text in aligned if text for link in text[3])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(0,) * 6 + ("",) if t is None else (
        t[0], t[1], len(t[2]), len(t[3]), sum(counts[x] == best[x[1]] for x in t[3]), sum(counts[x] for x in t[3]),
        hashlib.sha256(";".join(t[2]).encode()).hexdigest()) for t in aligned]


def test_alignment_equals_brute_force(spark):
    draw = random.Random(4)
    texts = ODD_TEXTS + [" ".join("".join(draw.choices("etaoinshrdluéß5-", k=draw.randrange(1, 12))) for _ in range(draw.randrange(200))) for _ in range(150)]
    docs = rows_of(spark, texts, texts)
    pair = read_tokenizers(spark, jobs.tokenizer_file(jobs.BYTE_BPE), jobs.tokenizer_file(jobs.PIECES))
    want = Counter((i if i % 50 else None, *row) for i, row in enumerate(brute_alignment(texts)))
    for share in (0, 1e-4, 2):  # all pairs sent to the tasks, some of them, none
        assert Counter(map(tuple, align_tokens(docs, "doc_id", "text", pair, share).collect())) == want
    assert align_tokens(docs.limit(0), "doc_id", "text", pair).isEmpty()


def test_links_of_any_two_token_lists():
    draw = np.random.default_rng(5)
    for _ in range(300):
        size = int(draw.integers(1, 120))
        a, b = (np.append(np.flatnonzero(draw.random(size - 1) < draw.choice([0.2, 0.9, 1.0])) + 1, size) for _ in "ab")
        starts = [np.append(0, ends[:-1]) for ends in (a, b)]
        want = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(starts[0][i], starts[1][j]) < min(a[i], b[j])]
        assert list(zip(*(x.tolist() for x in align(a, b)))) == want
