"""Every text operator against a plain restatement, on small made-up rows with odd ones among them."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from confsmith.llm import (language_model, near_duplicates, near_vectors, personal_data, quality_rules, queries, repeated_passages,
                           sentence_pieces, source_mix, token_counts, url_rules)
from confsmith.llm.queries import SITES
from confsmith.session import checkpoint_root

LOWER = {c: c + 32 for c in range(65, 91)}
VOCABULARY = ["the", "Of", "and", "straße", "été", "niño", "to", "in", "word,", "end."] + [f"w{i}" for i in range(60)]


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def made_up_texts(seed=1, n=40):
    """Made-up prose with copies, near copies, shared passages, and null, blank, short and long texts."""
    r = random.Random(seed)
    prose = lambda k: " ".join(r.choice(VOCABULARY) for _ in range(k))
    passage, texts = prose(30), [prose(r.randrange(5, 120)) for _ in range(n)]
    texts += [texts[0], texts[0], texts[1].replace("the", "a", 1), f"{prose(9)} {passage}\n{prose(9)}", f"{passage} {passage}"]
    edited = prose(200).split(" ")
    for _ in range(6):
        edited[r.randrange(len(edited))] = "changed"
        texts.append(" ".join(edited))
    return texts + [None, "", " \n\t ", "one", "One two", "same " * 3000, " \x1c x", None, ""]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", 7) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, N_Words int").repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture(scope="module")
def nothing(spark, docs):
    return spark.createDataFrame([], docs.schema)


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_quality_statistics(docs, texts, nothing):
    for r in quality_rules.judge_quality(docs).collect():
        w = words(texts[r["doc_id"]])
        count = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if count[g] > 1 for k in range(3)}
        lines = [x for x in (texts[r["doc_id"]] or "").split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.judge_quality(nothing).count() == 0


def test_outliers_are_rejected_and_clean_texts_kept(spark):
    r = random.Random(2)
    clean = [" ".join(r.choice(VOCABULARY) + r.choice(["a", "b", "c", ""]) for _ in range(r.randrange(80, 300))) for _ in range(300)]
    junk = [" ".join(w + "$$$###" for w in clean[i].split(" ")) for i in range(60)]
    rows = [(i, t, "en", None) for i, t in enumerate(clean + junk)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {x["doc_id"] for x in judged.filter("kept").collect()} == set(range(300))


def test_different_texts_with_equal_counts_all_set_what_is_usual(spark):
    """The texts are made up; most have equal counts, 150 hold ever more marks, and the last is mostly marks."""
    r = random.Random(5)
    plain = lambda k: " ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(k))
    texts = [plain(60) for _ in range(1200)] + [f"{plain(60)} {'#' * (2 * k + 1)}" for k in range(150)] + [f"{plain(60)} {'#' * 250}"]
    rows = [(i, t, "en", None) for i, t in enumerate(texts)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {x["doc_id"] for x in judged.filter("kept").collect()}
    assert kept >= set(range(1200)) and 1350 not in kept


def test_url_rules(spark):
    urls = ["http://a.com/x", "https://EXAMPLE.com/en/1?q", "https://www.example.com/en/1", "http://b.net/es/", "http://b.net/es", None,
            "nothing", "http://com", "http://x.org/Free-Download/1", "http://x.org/casinos", "http://casino.org#a", "http://notcom/", "http://a.com/x"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, Host string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.filter_urls(pages, [*SITES, *url_rules.DEFAULT_RULES]).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), (None, "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"), (None, "block"), (None, "allow"), ("com/", "allow")]


def test_sources_never_stray_a_block_from_their_share(spark, nothing):
    rows = [(i, "x" * 99, s) for i, s in enumerate(["a"] * 500 + ["b"] * 300 + [None] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), (None, 3.0)], "source string, weight double")
    placed = source_mix.mix_sources(docs, weights, period=10, block_bytes=1000, slice_texts=50).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(1000))
    served = dict(sorted({r["slot"]: r["source"] for r in placed}.items()))
    share, seen = {"a": 0.5, "b": 0.2, None: 0.3}, Counter()
    for slot in range(min(max(s for s, x in served.items() if x == source) for source in share)):
        seen[served[slot]] += 1
        assert all(abs(seen[s] - w * (slot + 1)) < 1 for s, w in share.items())
    assert source_mix.mix_sources(nothing).count() == 0


@pytest.mark.parametrize("sources, tiny", [(300, 0), (1500, 0), (300, 200)])
def test_many_sources_leave_a_large_one_its_share(spark, sources, tiny):
    """Made-up sources: one with half of the mix, many small ones, and some with next to nothing."""
    weight = {f"s{i}": 1.0 for i in range(sources)} | {f"t{i}": 1e-4 for i in range(tiny)}
    weight["half"] = sum(weight.values())
    weights = spark.createDataFrame(list(weight.items()), "source string, weight double")
    order = [r["source"] for r in source_mix.serving_order(source_mix.whole_shares(weights)).orderBy("slot").collect()]
    assert tiny or abs(order.count("half") / len(order) - 0.5) < 1e-3
    share, seen = {s: n / len(order) for s, n in Counter(order).items()}, Counter()
    for slot, source in enumerate(order, 1):
        seen[source] += 1
        assert abs(seen[source] - share[source] * slot) < 1
    docs = spark.createDataFrame([(i, "x" * 99, s) for i, s in enumerate(["half"] * 9000 + [s for s in weight if s != "half"] * 3)],
                                 "doc_id long, text string, source string")
    served = [r["source"] for r in source_mix.mix_sources(docs, weights, block_bytes=100).orderBy("slot").collect()]
    assert len(served) == docs.count()
    assert abs(served[:sources * 4].count("half") / (sources * 4) - 0.5) < 2e-3


@pytest.mark.parametrize("apply", [source_mix.mix_sources, quality_rules.judge_quality])
def test_columns_named_like_working_columns_come_back(spark, apply):
    names = ["turn", "scale", "share", "centre", "precision", "texts", "block", "period"]
    rows = [(i, f"word{i} " * 60, "en", "a", *[f"{n}{i}" for n in names]) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    assert sorted(tuple(r) for r in apply(docs).select("doc_id", *names).collect()) == [(r[0], *r[4:]) for r in rows]


def test_encoded_documents_keep_the_order_of_the_mix(spark, tmp_path):
    rows = [(i, f"text {i} " * (1 + i % 50), f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    expected = [r["doc_id"] for r in source_mix.mix_sources(docs).orderBy("slot", "place").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        corpus_pipeline.order_by_mix(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "mixed").glob("part-*"))) > 1
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    assert [r["doc_id"] for r in encoded.orderBy("part", "part_row").collect()] == expected


def test_near_duplicates(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = [x.translate(LOWER) for x in words(t)]
        sets[i] = set(zip(w, w[1:], w[2:])) or ({tuple(w)} if w else set())
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.link_near_duplicates(docs, 3, 85).collect()}
    root = components(sets, linked)
    assert linked and got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_duplicates.link_near_duplicates(nothing).count() == 0


def test_large_nodes_are_compared_in_chunks(docs, monkeypatch):
    whole = near_duplicates.link_near_duplicates(docs, 3, 85).collect()
    monkeypatch.setattr(near_duplicates, "LEAF", 2)
    assert sorted(near_duplicates.link_near_duplicates(docs, 3, 85).collect()) == sorted(whole)


def test_near_vectors(spark):
    r = np.random.default_rng(3)
    centre = r.normal(size=(40, 16))
    rows = [(centre[i % 40] + r.normal(size=16) * r.choice([0.05, 0.2, 0.5])).tolist() for i in range(300)]
    rows += [rows[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    data = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(rows)]
    ok = {i: np.array(v) for i, v, label in data if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a, b in combinations(ok, 2) if a % 2 == b % 2 and len(ok[a]) == len(ok[b])
              and ok[a] @ ok[b] / np.linalg.norm(ok[a]) / np.linalg.norm(ok[b]) >= 0.93]
    got = near_vectors.link_near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()
    count = Counter(i for pair in linked for i in pair)
    assert len(got) == len(data)
    found = sum(x["n_links"] for x in got) / sum(count.values())
    assert 0.97 <= found <= 1 and all(x["n_links"] <= count[x["vec_id"]] for x in got)
    root = components(range(len(data)), linked)
    assert sum(x["component_id"] == root[x["vec_id"]] for x in got) >= 0.97 * len(data)


def test_language_model(docs, texts, nothing):
    training = docs.filter("doc_id % 3 > 0")
    tokens = {i: [w.translate(LOWER) for w in words(t)] + [None] for i, t in texts.items()}
    count = Counter(w for i, t in tokens.items() if i % 3 for w in t)
    total, known = sum(count.values()), len(count)
    scored = {r["doc_id"]: r for r in language_model.score_texts(docs, training).collect()}
    assert scored.keys() == texts.keys()
    for i, t in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + known + 1)) for w in t)
        assert scored[i]["base_score"] == pytest.approx(base) and scored[i]["train_tokens"] == total
        assert (scored[i]["n_tokens"], scored[i]["n_known"]) == (len(t), sum(w in count for w in t))
    held = [r for i, r in scored.items() if i % 3 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.score_texts(nothing, nothing).count() == 0


def test_scores_do_not_depend_on_what_the_automaton_holds(docs):
    training = docs.filter("doc_id % 3 > 0")
    whole, split, none = ({r["doc_id"]: (r["n_known"], r["base_score"], r["score"]) for r in language_model.score_texts(
        docs, training, least_share=share).collect()} for share in (0, 0.002, 1))
    for i, expected in whole.items():
        assert split[i] == pytest.approx(expected) and none[i] == pytest.approx(expected)


def test_automaton_probabilities_sum_to_one(docs):
    model, _ = language_model.train(docs, order=3, least_share=0)
    rare = 1 - sum((c - model.discount) / model.total for c in model.word_counts.tolist())
    for state in range(min(len(model.shorter), 30)):
        total, cost, at = rare, 0.0, state
        while at:
            cost, at = cost + model.backoff[at], model.shorter[at]
        total *= 10 ** cost
        for word in range(len(model.words)):
            cost, at = 0.0, state
            while (at, word) not in model.arc:
                cost, at = cost + model.backoff[at], model.shorter[at]
            total += 10 ** (cost + model.arc[at, word][1])
        assert total == pytest.approx(1, abs=1e-6)


def test_training_leaves_only_the_weights_on_disk(spark, docs):
    checkpoint_root(spark)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.glob("rdd-*"))
    _, (weights, _) = language_model.train(docs, least_share=1)
    assert len(set(folder.glob("rdd-*")) - before) == 1 and weights.count() > 0


def odd_strings(letters, n=400):
    r = random.Random(4)
    return ["", None, " ", "   "] + ["".join(r.choice(letters) for _ in range(r.randrange(50))) for _ in range(n)]


def test_pieces_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = list(enumerate(odd_strings(["  ", " ", "the", "ing", "a", "é", "漢", "\n", "1", ".", "🎉", "▁", "<s>"]) + made_up_texts()))
    encoded = sentence_pieces.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), path).cache()
    assert {r["doc_id"]: r["pieces"] for r in encoded.collect()} == {i: library.encode(t or "") for i, t in rows}
    decoded = {r["doc_id"]: r["text"] for r in sentence_pieces.decode_texts(encoded, path).collect()}
    assert decoded == {i: (t or "").replace("▁", " ") for i, t in rows}


def test_documents_are_encoded_and_decoded(spark, tmp_path):
    texts = dict(enumerate(["Été  in the\n end ", None, "", "a ▁ mark", "漢🎉"]))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["decoded_sha256"], r["round_trip"]) for r in queries.document_pieces(spark, str(tmp_path)).collect()}
    assert got == {i: (hashlib.sha256((t or "").replace("▁", " ").encode()).hexdigest(), "▁" not in (t or "")) for i, t in texts.items()}


def test_passages(docs, texts, nothing):
    seen, expected = set(), {}
    for i in sorted(texts):
        w = words(texts[i])
        removed = set()
        for s in range(len(w) - 19):
            window = tuple(w[s:s + 20])
            removed |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(w), len(removed), hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in removed).encode()).hexdigest())
    got = repeated_passages.remove_repeated_passages(docs).withColumn("sha", F.sha2("text", 256)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["sha"]) for r in got} == expected
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_token_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.WordCounter(file.read())
    texts = odd_strings([" ", "The", "ing's", "É", "Σ", "漢", "́", "\n", "12", "...", "<|endoftext|>", "aaaa", "\x1c", "\u0085"]) + made_up_texts()
    assert counter(pa.array(texts)).tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_personal_data(spark):
    """The numbers and addresses are made up."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in match.split(".")), "card": 12 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15}[kind]

    rows = list(enumerate(odd_strings(["4", "0", "15", " ", "-", ".", "@", "+", "(", "a", "_", "é", "4111111111111111", "a@b.co", "256"], 900)
                          + ["1 2 3 4 " * 4000, "x@" + "a." * 9000 + "b"]))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    got = {r["doc_id"]: r["s"] for r in found.select("doc_id", personal_data.span_text(F.col("base_spans")).alias("s")).collect()}
    for i, t in rows:
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, t or "") if valid(kind, m[0]))
        assert got[i] == ",".join(s[2] for s in spans), t


def test_masking(spark):
    """The numbers are made up; the account number is a published example."""
    texts = ["mail a@b.org now", "card 4111111111111111 4111111111111111", "IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.",
             "tel 030 1234567", "order 030 1234567", None]
    masked = personal_data.mask_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == [
        "mail <EMAIL> now", "card <CARD> <CARD>", "IBAN <IBAN>.", "IBAN GB83 WEST 1234 5698 7654 32.", "tel <PHONE>", "order 030 1234567", None]
