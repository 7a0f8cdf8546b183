"""Corpus operators against brute force, on small made-up texts with nulls, blanks, ties and repeated rows."""

import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm import (
    content_sort,
    count_trees,
    disclosure,
    kd_search,
    line_chunks,
    queries,
    shards,
    simhash,
    source_mix,
    toxicity,
    word_bpe,
)

LONG = " ".join(f"word{i % 700}" for i in range(20_000))
# The columns size, kept and shard carry names that results use.
SCHEMA = "doc_id long, text string, source string, size string, kept string, shard string"
TEXTS = [
    (1, "the quick brown fox jumps"), (2, "the quick  brown\nfox jumps"), (3, None), (4, ""), (5, " \t\r\n"),
    (6, LONG), (7, LONG + " x"), (8, "Über ÇA va bien? 日本 İx <|endoftext|> é Σας"), (9, "a"), (9, "a"), (None, "no key"), (10, "it's 2 o'clock"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if n % 4 == 0 else f"s{n % 3}", "x", "y", "z") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("hot_part", [1000, 2])
def test_exact_copies(docs, nothing, monkeypatch, hot_part):
    monkeypatch.setattr(content_sort, "HOT_PART", hot_part)
    rows = content_sort.mark_copies(docs).collect()
    groups = {}
    for key, text in TEXTS:
        groups.setdefault(squeeze(text), []).append((-len(text or ""), key is None, key))
    assert len(rows) == len(TEXTS)
    for r in rows:
        group = groups[squeeze(r.text)]
        assert (r.keep_id, r.group_size) == (min(group)[2], len(group))
        assert r.text_sha256 == hashlib.sha256(squeeze(r.text).encode()).hexdigest()
    assert sum(r.kept for r in rows) == len(groups)
    kept = content_sort.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert content_sort.mark_copies(nothing).count() == 0


def test_fingerprints_follow_their_definition():
    for text in [t for _, t in TEXTS if t] + ["One\x0btwo\x1cthree four", "É é E e " * 9]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode(), 3) % 2**64 == bits


def test_fingerprint_links_connect_what_all_pairs_connect(spark):
    random = np.random.default_rng(1)
    prints = {int(x) for x in random.integers(-(2**63), 2**63 - 1, 40)}
    for p in list(prints):
        for _ in range(6):
            p ^= 1 << int(random.integers(0, 63))
            prints.add(p)
    for most in (1, 2):
        root = {p: p for p in prints}
        find = lambda p: p if root[p] == p else find(root[p])
        for a, b in combinations(prints, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= most:
                root[find(a)] = find(b)
        marks = spark.createDataFrame([(p, p) for p in prints], "id long, fp long")
        least = {}
        for p in prints:
            least[find(p)] = min(p, least.get(find(p), p))
        assert {r.id: r.component_id for r in simhash.group_near_copies(marks, most).collect()} == {p: least[find(p)] for p in prints}


def test_near_copies(docs, nothing):
    groups = {}
    for r in simhash.near_copies(docs).collect():
        groups.setdefault(r.component_id, []).append(r.id)
    assert sorted(groups[3]) == [3, 4, 5] and groups[9] == [9, 9] and sorted(groups[1]) == [1, 2]
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert simhash.drop_near_copies(nothing).count() == 0


def test_mix(docs, nothing):
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == len(TEXTS)
    by_source = {}
    for r in rows:
        assert r["size"] == len((r.text or "").split()) or r.doc_id == 8
        assert 0 <= r.taken <= 2 * r["size"]
        by_source.setdefault(r.source, []).append(r)
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
        assert group[0].source_size == sum(r["size"] for r in group)
    mixed = source_mix.mixed_documents(source_mix.mix_sources(docs, least_copies=1), ["doc_id", "text"])
    assert mixed.distinct().count() == docs.select("doc_id", "text").distinct().count()
    assert source_mix.mix_sources(nothing).count() == 0


def test_block_quotas_follow_the_quotients():
    assert source_mix.allocate_blocks([53, 24, 23], [99] * 3, 7, 1) == [[3], [2], [2]]
    assert source_mix.share_out(10, [3, 1], [2, 100]) == [2, 8]


def test_sources_of_any_size_meet_their_targets():
    sizes = [("large", 9_000_000_000), ("small", 20_000), ("tiny", 7), ("wordless", 0)]
    for least in (0, 1):
        plan = source_mix.plan_mix(sizes, (3, 1, 2), 1.5, least, 2, 16)
        for _, size, target, reads, ends in plan:
            assert reads == ends[-1] == round(target) and least * size <= reads <= 2 * size
            assert ends == sorted(ends)
        shards = [sum(p[4][k] - (p[4][k - 1] if k else 0) for p in plan) for k in range(16)]
        assert max(shards) - min(shards) <= 2 * 9_000_000_000 * 1.5 / source_mix.BLOCKS


def test_shards(docs, nothing):
    rows = shards.shuffle_into_shards(docs, 5, bucket_bytes=1000).collect()
    slots = {}
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 8
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(TEXTS) // 5, len(TEXTS) // 5 + 1}
    assert shards.shuffle_into_shards(nothing, 5).count() == 0


def test_written_shards_hold_every_row(spark, docs, scratch):
    sharded = shards.shuffle_into_shards(docs, 5)
    path = os.path.join(scratch, "shards")
    shards.write_shards(sharded, path)
    places = lambda df: sorted((r.shard, r.slot, r.doc_id or 0, r.text or "") for r in df.collect())
    assert places(spark.read.parquet(path)) == places(sharded)
    assert sum(name.startswith("shard=") for name in os.listdir(path)) == 5


def test_word_bpe_equals_the_library(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoded = word_bpe.encode(docs, path)
    for r in encoded.withColumn("back", word_bpe.decode(F.col("ids"), path)).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.back == library.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode(nothing, path).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(kd_search, "SHARD_VECTORS", 200)
    monkeypatch.setattr(kd_search, "BLOCK_QUERIES", 30)
    random = np.random.default_rng(2)
    points = random.integers(-9, 9, (900, 4)).astype(float)
    points[::3] = 7.0  # many equal vectors
    vectors = spark.createDataFrame([(i, i // 2, p.tolist()) for i, p in enumerate(points)], "row long, vec_id long, vector array<double>")
    got = {}
    for r in kd_search.top_products(vectors, vectors.where("row % 10 = 0"), 4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in range(0, 900, 10):
        scores = sorted((-int(p @ points[q]), i // 2) for i, p in enumerate(points) if i != q)[:4]
        assert sorted(got[q // 2]) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_broken_vectors_take_no_part_in_the_search(spark, scratch):
    good = {0: [0.5, 1.0], 50: [1.0, -0.25], 3: [0.5, 1.0], 4: [-1.0, 0.001]}
    broken = {100: None, 5: [None, 1.0], 6: [float("nan"), 9.0], 7: [float("inf"), 9.0]}
    schema = "vec_id long, embedding array<float>"
    path = os.path.join(scratch, "embeddings.parquet")
    spark.createDataFrame(list({**good, **broken}.items()), schema).write.parquet(path)
    whole = {i: np.floor(np.array(v, "f4") * 256.0).astype(int) for i, v in good.items()}
    wanted = []
    for q in (0, 50):
        hits = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)
        wanted += [(q, n + 1, i, -s) for n, (s, i) in enumerate(hits)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, scratch).collect())) == wanted
    spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, "none", "embeddings.parquet"))
    assert queries.nearest_embeddings(spark, os.path.join(scratch, "none")).count() == 0


def test_toxic_sentences_are_found():
    # Made-up sentences; "grunk" stands for an insult.
    clean = [f"Plain text number {i}. It says nothing bad. All is well here" for i in range(60)]
    toxic = [f"Plain text number {i}. You are a grunk indeed. All is well here" for i in range(60)]
    model = toxicity.train(clean[:40] + toxic[:40], [0] * 40 + [1] * 40)
    scorer = toxicity.Scorer(model, 0.3)
    assert all(scorer.score(t)[0] < 0.3 for t in clean[40:])
    for text in toxic[40:]:
        score, found = scorer.score(text)
        assert score >= 0.3 and ["grunk" in text[s["start"] : s["end"]] for s in found] == [True]
    assert scorer.score("")[0] == 0
    assert toxicity.train([], []).weights == {}


def test_toxicity_is_learned_from_long_documents_and_those_that_exist(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TOXIC_DOCS", 20)
    monkeypatch.setattr(toxicity, "CLEAN_DOCS", 20)
    monkeypatch.setattr(toxicity, "TRAINING_CHARS", 60)
    # Made-up sentences; "grunk" stands for an insult.  Half of the texts are longer than 60 characters.
    texts = [(i, ("You are a grunk indeed. " if i % 2 else "It says nothing bad. ") + "All is well here. " * (1 + i // 2 % 2 * 2)) for i in range(40)]
    labels = [(i, i % 2) for i in range(4000)]
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: seen.extend(zip(texts, toxic)))
    toxicity.fit(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert sorted(seen) == sorted((t, i % 2) for i, t in texts)


def test_personal_data_and_the_words_that_disclose_it(spark, nothing):
    # Made-up addresses and numbers.
    texts = [f"Filler{i} text. Ask Zorblax at zorb@mail.example.org now" for i in range(4)]
    texts += ["a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 or +1 (555) 010-9999", "x" * 50_000 + "@", None, "1 " * 30_000, "text now at Ask"]
    texts += ["text now at ask"] * 5
    rows = disclosure.sanitise(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    found = {r.text: [(s.kind, s.value) for s in r.spans] for r in rows}
    assert found[texts[0]] == [("term", "Filler0"), ("term", "Zorblax"), ("email", "zorb@mail.example.org")]
    assert found[texts[4]] == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("term", "1"), ("ip", "5.6.7.8"), ("term", "300"), *[("term", "1")] * 3,
        ("term", "card"), ("card", "4111 1111 1111 1111"), ("term", "or"), ("phone", "+1 (555) 010-9999"), ("term", "1"),
    ]
    assert found[texts[5]] == found[None] == found[texts[7]] == found[texts[8]] == []
    assert {r.text: r.clean_text for r in rows}[texts[0]] == "<term> text. Ask <term> at <email> now"
    assert disclosure.sanitise(nothing).count() == 0


def test_rare_words_disclose_values_of_few_documents(spark):
    # Made-up names and addresses.
    far = "common filler words " * 20
    texts = [f"Quillon wrote from quill@mail.example.org {far} remote", f"{far} Vexley {far} vex@mail.example.org", f"vex@mail.example.org {far} Vexley"]
    texts += ["wrote from remote"] * 3 + [far] * 3
    rows = disclosure.sanitise(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    terms = {r.text: [s.value for s in r.spans if s.kind == "term"] for r in rows}
    assert [terms[t] for t in texts] == [["Quillon"], ["Vexley"], ["Vexley"]] + [[]] * 6


def test_repeated_passages_go_where_they_stand_again(spark, nothing):
    passage = [f"line {i} of a passage that many documents share with each other" for i in range(30)]
    texts = ["\n".join([f"own {d} {i} " * 9 for i in range(d + 3)] + passage + [f"end {d}"]) for d in range(6)] + [None, ""]
    rows = line_chunks.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0].clean_text == texts[0] and rows[6].clean_text is None and rows[7].clean_text == ""
    for d in range(1, 6):
        lines, kept = texts[d].split("\n"), rows[d].clean_text.split("\n")
        gone = {i for c in rows[d].removed for i in range(c["first"], c["last"] + 1)}
        assert kept == [line for i, line in enumerate(lines, 1) if i not in gone]
        # The lines before the passage's first cut and after its last one stay.
        assert len(gone) >= 15 and all(lines[i - 1] in passage for i in gone)
    assert line_chunks.remove_repeated(nothing).count() == 0


def test_repeated_passages_of_short_lines_go_from_first_to_last_line(spark):
    passage = [f"short line {i} of a list that stands in several of these documents" for i in range(4)] + ["", "its end has few words"]
    texts = ["\n".join([f"before {d} {i}" for i in range(d + 2)] + passage + [f"after {d} {i}" for i in range(3)]) for d in range(12)]
    verse = ["la la la la la"] * 25
    rows = spark.createDataFrame(list(enumerate([*texts, "\n".join(verse)])), "doc_id long, text string")
    removed = {r.doc_id: [(c["first"], c["last"]) for c in r.removed] for r in line_chunks.remove_repeated(rows).collect()}
    assert removed == {0: [], **{d: [(d + 3, d + 8)] for d in range(1, 12)}, 12: [(11, 25)]}


def test_one_of_several_equal_rows_keeps_its_passages(spark):
    text = "\n".join(f"line {i} of a text that stands in several rows" for i in range(12))
    rows = spark.createDataFrame([(1, text), (1, text), (1, text), (None, text), (2, text + "\n" + text)], "doc_id long, text string")
    left = sorted((r.doc_id or 9, len(r.clean_text or "")) for r in line_chunks.remove_repeated(rows).collect())
    assert left[:3] == [(1, 0), (1, 0), (1, len(text))] and left[4] == (9, 0)
    # Only the chunk across the seam of the two halves is new.
    assert left[3][0] == 2 and left[3][1] < len(text)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def whole_count(text, ranks):
    return len(count_trees._encoding(ranks).encode_ordinary(text))


def test_texts_are_cut_only_where_no_token_lies(ranks):
    random = np.random.default_rng(4)
    signs = ["a", "s", "ll", "É", "日", "7", "½", "'", "!", "_", "\u0301", "€", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "\x00"]
    for _ in range(3000):
        text = "".join(random.choice(signs, 12))
        places = [0, *(cut.start() for cut in count_trees.CUT.finditer(text)), len(text)]
        assert sum(whole_count(text[a:b], ranks) for a, b in zip(places, places[1:])) == whole_count(text, ranks), repr(text)


def test_token_counts_follow_edits(ranks):
    random = np.random.default_rng(3)
    inserted = ["", " ", "x", "  \n", "'", " new words", LONG[:2000], "日本、" * 200]
    for text in ["", "a", LONG[:3000], "  two  spaces \n\n and it's   " * 60, "日本" * 400]:
        tree = count_trees.CountTree.over(count_trees.segments(text), ranks)
        for _ in range(60):
            start = int(random.integers(0, len(text) + 1))
            edit = {"start": start, "end": min(len(text), start + int(random.integers(0, 600))), "text": inserted[random.integers(len(inserted))]}
            new, _ = count_trees.edit_text(text, tree, [edit], ranks)
            assert new == text[:start] + edit["text"] + text[edit["end"] :]
            assert tree.tokens[1] == whole_count(new, ranks) and tree.chars[1] == len(new)
            text = new


def test_small_edits_encode_little_however_much_was_inserted(ranks):
    for new in (LONG[:100_000], "長い文、" * 25_000):
        text, tree = "a short text", count_trees.CountTree.over(["a short text"], ranks)
        text, encoded = count_trees.edit_text(text, tree, [{"start": 3, "end": 3, "text": new}], ranks)
        assert encoded == len(text)
        for place in (0, 50_000, len(text)):
            text, encoded = count_trees.edit_text(text, tree, [{"start": place, "end": place, "text": "x"}], ranks)
            assert encoded < 600
        assert tree.tokens[1] == whole_count(text, ranks)


def test_token_counts_of_a_table(docs, nothing, ranks):
    edits = F.expr("if(length(text) > 3, array(named_struct('start', 1, 'end', 3, 'text', 'new'), named_struct('start', 0, 'end', 0, 'text', null)), null)")
    trees = count_trees.build_trees(docs.withColumn("edits", edits).withColumn("encoded_chars", F.lit("clash")), ranks)
    rows = trees.withColumn("before", count_trees.total(F.col("tree"))).withColumn("old", F.col("text"))
    edited = count_trees.apply_edits(rows, ranks).withColumn("after", count_trees.total(F.col("tree"))).collect()
    assert sorted((r.doc_id or 0, r.old or "") for r in edited) == sorted((i or 0, t or "") for i, t in TEXTS)
    for r in edited:
        old = r.old or ""
        assert r.text == (old[:1] + "new" + old[3:] if len(old) > 3 else old)
        assert (r.before, r.after) == (whole_count(old, ranks), whole_count(r.text, ranks))
        assert r.encoded_chars <= 1000 and r["size"] == "x"
    assert count_trees.apply_edits(count_trees.build_trees(nothing.withColumn("edits", edits), ranks), ranks).count() == 0
