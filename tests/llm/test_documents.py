"""Operators on documents against brute force, over small made-up tables with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from realtyflow.llm import (exact_dedup, fuse_filter, language_id, quality_classifier, quality_rules,
                            secret_scan, sentence_pieces, source_mix, substring_dedup, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [f"w{i}" for i in range(400)]


def made_up_texts(seed=3):
    """Texts with exact and near copies, shared passages, repetition and odd white space."""
    draw = random.Random(seed)
    text = lambda n: " ".join(draw.choices(VOCABULARY, k=n))
    base, passage = text(60), text(20)
    near = [" ".join(w if i != k else "other" for i, w in enumerate(base.split())) for k in (0, 30, 59)]
    return [None, "", " \n\t", "one", "one two", "One  TWO", base, base, base.replace(" ", "\n", 5), base.upper(), *near, text(40) + " " + passage + " " + text(9),
            passage, passage + " " + text(80), "x " * 70, "same line\nsame line\nother line", *[text(n) for n in (12, 13, 14, 90)], "été " * 3, text(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", None, "b"][i % 3], 1, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, key string").withColumn("lang", F.lit("en"))


def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("digits", [32, 1])
def test_exact_duplicates_equal_brute_force(docs, digits):
    """With one digit most digests clash, so the comparison of texts decides."""
    groups = defaultdict(list)
    for i, t in texts(docs).items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact_dedup.deduplicate(docs.filter("doc_id < 9"), docs.filter("doc_id >= 9"), digits).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want


def test_fuse_filter_has_every_key_and_few_others():
    draw = np.random.default_rng(0)
    for n in (0, 1, 3, 1000, 30_000):
        keys = draw.integers(0, 1 << 63, n, dtype=np.uint64)
        data = fuse_filter.build(keys)
        assert fuse_filter.contains(data, keys).all()
        assert fuse_filter.contains(data, draw.integers(0, 1 << 63, 20_000, dtype=np.uint64)).mean() < 0.01


def test_repeated_passages_equal_brute_force(docs):
    words = {i: WORD.findall(t) for i, t in texts(docs).items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert any(v[1] for v in want.values())
    assert {r["doc_id"]: tuple(r)[1:] for r in substring_dedup.remove_repeated_passages(docs).collect()} == want


def test_repeated_passages_are_the_same_in_many_fragments(docs):
    paths = lambda **size: sorted(map(tuple, substring_dedup.repeated_paths(docs, **size).collect()))
    assert paths() == paths(fragment_characters=300) != []


def test_quality_measures_equal_brute_force(docs):
    for r in quality_rules.apply_rules(docs).collect():
        t = texts(docs)[r["doc_id"]]
        w, lines, windows = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)], defaultdict(list)
        for k in range(len(w) - 2):
            windows[tuple(w[k:k + 3])].append(k)
        repeated = len({k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)})
        assert tuple(r)[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), repeated, len(w) < 50 or 2 * repeated > len(w))


def test_secrets_are_placed_and_told_from_examples(spark):
    # Made-up credentials for the test.
    shared, own = "Bearer abcdefghij0123456789", "Bearer zyxwvutsrq9876543210"
    rows = [(1, f"é token = 'abc123XYZ' {shared}", "a"), (2, f"{shared} {own}", "b"), (3, "AKIA" + "Q" * 16 + " secret:ab", "b"), (4, "0123456789abcdef" * 2, None), (5, None, "a")]
    got = {r["doc_id"]: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[1]["spans"] == "assign:2:20" and got[2]["spans"] == f"bearer:{len(shared) + 1}:{len(shared) + 1 + len(own)}"
    assert (got[3]["n_assign"], got[3]["n_access"], got[4]["n_hex"], got[5]["spans"]) == (0, 1, 1, "")
    assert got[1]["base_sha256"] == hashlib.sha256(b"assign:2:20").hexdigest() and got[2]["n_shared"] == 1


def test_mix_meets_targets_with_whole_documents(spark):
    rows = [(i, "w " * (i % 40 + 1), "abc"[min(i % 5, 2)]) for i in range(900)] + [(900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_shares(docs).collect()
    taken, target = Counter(), {}
    for r in got:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    # Whole texts of sizes 1, 6, 11 ... can miss a target by a few words.
    assert len(got) == 901 and all(abs(taken[s] - t) <= 5 for s, t in target.items())
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mix_shares(docs.repartition(7)).collect()))
    assert source_mix.mix_documents(docs).count() == sum(len(r["shards"]) for r in got)


def test_mix_fills_targets_beside_very_long_documents(spark):
    """Each source has one document of two fifths of its words, which often does not fit where the target ends."""
    sized = spark.createDataFrame([(s * 10_000 + i, f"s{s}", 50 if i else 40_000) for s in range(60) for i in range(1201)], "doc_id long, source string, size long")
    taken = source_mix.in_shards(sized, *source_mix.plan_mix(sized)).groupBy("source").agg(F.sum(F.col("size") * F.size("shards")).alias("taken"), F.first("target").alias("target"), F.max(F.size("shards")).alias("copies"))
    for r in taken.collect():
        assert abs(r["taken"] - r["target"]) <= 50 and r["copies"] <= 2


def test_pieces_decode_to_the_text_and_come_best_first(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
    pieces = sentence_pieces.load_pieces(model)

    def all_scores(part):
        if not part:
            return [0.0]
        starts = [pieces.found.get(part[:k], None) for k in range(1, len(part) + 1)]
        return [piece[1] + rest for piece in starts if piece for rest in all_scores(part[piece[0]:])]

    for part in ("▁hello", "▁Then,", "abcab", "▁▁▁▁▁x"):
        assert np.allclose([s for _, s in sentence_pieces.segmentations(part, pieces, 7)], sorted(all_scores(part), reverse=True)[:7])
    for text in ("", " ", " a  b\n\n", "▁x▁ y", "日本 \x00 ﷽"):
        assert all(sentence_pieces.decode(ids, pieces) == text for ids, _ in sentence_pieces.encode(text, sentence_pieces.Searched(pieces, 4)))
    # The n best of whole texts, over all ways to cut them; indented code keeps its pieces for runs of spaces.
    for text in ("to be", "a\n    b", "x  y"):
        every = sorted(all_scores("▁" + text.replace(" ", "▁")) if "\n" not in text else [a + b + pieces.byte_score for a in all_scores("▁a") for b in all_scores("▁▁▁▁b")], reverse=True)
        got = sentence_pieces.encode(text, sentence_pieces.Searched(pieces, 6))
        assert np.allclose([score for _, score in got], every[:6]) and len({tuple(ids) for ids, _ in got}) == len(got)
        assert all(sentence_pieces.decode(ids, pieces) == text for ids, _ in got)
    indent = sentence_pieces.encode("if x:\n        y", sentence_pieces.Searched(pieces, 1))[0][0]
    assert any(pieces.raw[i].strip(b" ") == b"" and len(pieces.raw[i]) > 4 for i in indent)
    encoded = sentence_pieces.encode_documents(docs, model, 3)
    for r in encoded.filter("n_pieces > 20").collect():
        assert r["score"] >= r["others"][0]["score"] >= r["others"][1]["score"]
        assert all(sentence_pieces.decode(o["ids"], pieces) == texts(docs)[r["doc_id"]] for o in r["others"])
    assert all(r["exact"] or r["ids"] is None for r in encoded.collect())
    assert {r["doc_id"]: r["text"] or "" for r in sentence_pieces.decode_documents(encoded, model).collect()} == texts(docs)


def test_folding_undoes_disguises():
    assert toxicity.fold("Y0u 1d10t, іdіоt! 2024") == " you idiot idiot 2024"
    found = toxicity.automaton({"trash": 3.0, "tra": 2.0})
    assert toxicity.matched(found, toxicity.fold("trash can, trash"))[0] == 3.0


def test_rare_insults_are_learned_from_large_samples_too(spark):
    """The insults are made up for the test; one is in half a percent of the toxic texts and in no other."""
    rows = [(" you zorgle" if i < 5 else " you blarg", 1, i % 2) for i in range(1000)] + [(" you there", 0, i % 2) for i in range(1000)]
    lexicon = toxicity.learn_lexicons(spark.createDataFrame(rows, "folded string, toxic int, half int"))[2]
    assert {"zorgle", "blarg"} <= lexicon.keys() and "you" not in lexicon


@pytest.mark.data
def test_classifiers_on_held_out_documents(spark, data_dir):
    """Accuracy on the third of the documents that no model has seen."""
    folder = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    share = lambda rows, right: rows.filter("held_out").selectExpr(f"avg(int({right}))").first()[0]
    assert share(language_id.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id"), "lang = lang_pred") > 0.98
    assert share(toxicity.toxic_documents(spark, folder).join(labels, "doc_id"), "toxic = predicted") > 0.97
    assert share(quality_classifier.document_quality(spark, folder).drop("quality").join(labels, "doc_id"), "(quality = 1) = keep") > 0.98


def test_languages_of_odd_texts(spark):
    hindi, english = "यह एक छोटी सी कहानी है और इसमें कुछ लोग रहते हैं ", "this is a small story and some people live in it "
    assert language_id.letters("किताब, 12² x") == "किताब x"
    rows = [(i, (hindi if i % 2 else english) * 5, "hi" if i % 2 else "en") for i in range(40)] + [(50, "² ½ 12", "en"), (51, None, None), (52, "", None), (53, english, None), (53, english, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify_languages(docs).collect()
    assert len(got) == len(rows) and all(r["lang_pred"] == ("hi" if r["doc_id"] % 2 else "en") for r in got if r["doc_id"] < 40)
    assert [r["lang_pred"] for r in got if r["doc_id"] >= 50] == ["und", "und", "und", "en", "en"]


def test_dictionaries_take_the_same_share_of_every_text_and_from_all_over_it():
    texts = [[f"t{chr(97 + i % 26)}{chr(97 + i // 26)}p{chr(97 + k)} " * 20 for k in range(language_id.SAMPLE_PLACES)] for i in range(400)]
    samples = language_id.evenly(texts).split("\n")
    assert len({s[:3] for s in samples}) == 400 and {s.split()[0][-1] for s in samples} == set("abcdefgh")


def test_secrets_of_a_very_long_run_of_letters(spark):
    # Made-up password for the test.
    text = "a" * 1_000_000 + " db://user:Zq81kfPw3x@host"
    got = secret_scan.scan_secrets(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).first()
    assert got["spans"] == f"hex:0:1000000,url:1000001:{len(text) - 4}"


def test_a_small_archive_and_one_text_in_a_third_of_all_rows(spark):
    texts = ["same  text" if i % 3 == 0 else f"text {i // 2}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t].append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.deduplicate(docs.filter("doc_id < 5"), docs.filter("doc_id >= 5")).collect()}
    assert got == {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_sites_are_judged_by_their_other_documents(spark):
    draw = random.Random(1)
    rows = [(i, host, path, min(.99, max(.01, draw.gauss(mean, .2)))) for i, (host, path, mean) in enumerate(
        [("a", "x", .9)] * 60 + [("a", None, .6)] * 9 + [("b", "x", .2)] * 40 + [(None, "x", .5)] * 20 + [("single", "y", .1)])]

    def means(key):
        sites = defaultdict(list)
        for r in rows:
            sites[key(r)].append(r[3])
        return sites

    hosts, paths, every = means(lambda r: r[1]), means(lambda r: r[1:3]), [r[3] for r in rows]
    mean = sum(every) / len(every)

    def strength(sites):
        spread = sum(sum(s) ** 2 / len(s) for s in sites.values()) / len(every) - mean ** 2 - mean * (1 - mean) * len(sites) / len(every)
        return min(10_000, max(5, mean * (1 - mean) / spread - 1)) if spread > 0 else 10_000

    odds = lambda p: p / (1 - p)
    for r in quality_classifier.with_site_quality(spark.createDataFrame(rows, "doc_id long, host string, path string, text_quality double")).collect():
        others = lambda site, k, prior: (sum(site) - r["text_quality"] + k * prior) / (len(site) - 1 + k)
        host = others(hosts[r["host"]], strength(hosts), mean)
        path = others(paths[r["host"], r["path"]], strength(paths), host)
        both = odds(r["text_quality"]) * odds(path) / odds(mean)
        assert (r["host_quality"], r["path_quality"], r["quality"]) == pytest.approx((host, path, both / (1 + both)))


def test_mix_targets_equal_sharing_in_turns(spark):
    """Sources that are full leave their excess to the others, until none has too much."""
    sizes = {"Z": 5000, "a": 40, "b": 900, "é": 10, "𝒳": 3000, None: 200}
    weight = dict(zip(sizes, (3, 1, 2) * 2))
    want, left, still = {}, 1.5 * sum(sizes.values()), set(sizes)
    while still:
        share = {s: left * weight[s] / sum(weight[o] for o in still) for s in still}
        full = {s for s in still if share[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] for s in full} or share
        left, still = left - sum(2 * sizes[s] for s in full), still - full if full else set()
    rows = [(s, size // 10) for s, size in sizes.items() for _ in range(10)]
    got = {r["source"]: r["target"] for r in source_mix.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert got == pytest.approx(want)


def test_matched_insults_equal_a_search_per_word():
    """Words, beginnings and weights are made up for the test."""
    draw = random.Random(7)
    lexicon = {"".join(draw.choices("ab", k=draw.randrange(2, 5))): draw.uniform(1, 3) for _ in range(9)} | {"tra": 2.0, "idiot": 3.0}
    for _ in range(200):
        words = draw.choices(["trash", "can", "canal", "idiot", "proof", "idiots", *("".join(draw.choices("abc", k=4)) for _ in range(6))], k=draw.randrange(12))
        text = "".join(f" {w}" for w in words)
        weights = []
        for i, word in enumerate(words):
            excepted = any(" ".join(words[i:]).startswith(phrase) for phrase in toxicity.EXCEPTIONS)
            weights += [max(w for b, w in lexicon.items() if word.startswith(b))] if not excepted and any(word.startswith(b) for b in lexicon) else []
        assert toxicity.matched(toxicity.automaton(lexicon), text) == pytest.approx((sum(weights), max(weights, default=0), len(words)))
