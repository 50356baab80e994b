"""The corpus operators on small tables with odd rows, held against plain Python."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platewise.llm import (
    bpe, exact_dedup, fuse_filter, html_content, language_id, line_dedup, lm_scoring, near_dedup, quality, secret_scan,
    source_mix,
)
from platewise.llm.components import connected_components
from platewise.llm.groups import Forest, alike_links, whole_runs
from platewise.llm.queries import TOKENIZER_FILE, tokenizer_spec

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def sentence(rng, words=60):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: exact and near copies, repeated lines, nulls, white space only, one very long text."""
    rng = random.Random(3)
    texts = [sentence(rng) for _ in range(12)]
    near = texts[0].split()
    near[-1] = "changed"
    line = "this line of more than eight words stands in several documents"
    texts += [texts[1].upper(), texts[1], " ".join(near), None, "", " \n\t ", "one two", "One two", "ÀB àb", "12 34 !?"]
    texts += [f"{line}\n{sentence(rng)}", f"{line}\nshort\nshort", sentence(rng, 30_000), "a b c d e " * 40]
    return [(i, text, "en" if i % 5 else None, f"s{i % 3}" if i % 4 else None, None, "x") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, lower=True):
    return ((text or "").translate(LOWER) if lower else text or "").encode().split()


def test_fuse_filter_holds_its_keys_and_few_others():
    rng = np.random.default_rng(5)
    for n in (0, 1, 5, 3000):
        keys = rng.integers(-(1 << 63), (1 << 63) - 1, n)
        built = fuse_filter.build(np.concatenate([keys, keys]))
        assert fuse_filter.contains(built, keys).all()
        assert fuse_filter.contains(built, rng.integers(-(1 << 63), (1 << 63) - 1, 20_000)).mean() < 0.01


def test_exact_copies_across_a_snapshot_and_a_batch(documents, rows, empty):
    found = exact_dedup.text_identities(documents)
    old, new = (exact_dedup.distinct_texts(found.filter(F.col("doc_id") % 2 == n)) for n in (0, 1))
    marked = exact_dedup.mark_copies(found, exact_dedup.merge_batch(new, [exact_dedup.write_snapshot(old)]))
    groups = {}
    for row in rows:
        groups.setdefault((row[1] or "").translate(LOWER), []).append(row[0])
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in marked.collect()} == want
    assert exact_dedup.distinct_texts(exact_dedup.text_identities(empty)).count() == 0


def test_near_copies_match_brute_force(documents, rows, empty):
    sets = {}
    for row in rows:
        own = words(row[1])
        sets[row[0]] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
    found = near_dedup.near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }
    assert near_dedup.near_duplicates(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_word_counts_never_claim_too_many_edits():
    rng = np.random.default_rng(2)
    for _ in range(200):
        line = rng.integers(0, 2**63, rng.integers(1, 600)).astype(np.uint64)
        edited, edits = line.tolist(), int(rng.integers(0, 9))
        for _ in range(edits):
            at = int(rng.integers(0, len(edited) + 1))
            edited[at : at + int(rng.integers(0, 2))] = rng.integers(0, 2**63, rng.integers(0, 2)).tolist()
        counts = line_dedup.word_counts([line, np.array(edited, dtype=np.uint64)])
        assert line_dedup.least_edits(counts[:1], counts[1:])[0] <= edits


def test_word_counts_tell_of_added_words():
    rng = random.Random(6)
    for _ in range(200):
        line = [rng.randint(0, 600) for _ in range(rng.randint(8, 700))]
        replaced, added = rng.randint(0, 8), rng.randint(0, 60)
        other = [1000] * replaced + line[replaced:] + [rng.randint(0, 600) for _ in range(added)]
        counts = line_dedup.word_counts([np.array(x, dtype=np.uint64) for x in (line, other)])
        assert added <= line_dedup.least_edits(counts[:1], counts[1:], added)[0] <= replaced + added


def test_repeated_lines_go_once(documents, rows, empty):
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert len(found) == len(rows)
    ids = {row[1]: row[0] for row in rows}
    several = [i for text, i in ids.items() if text and text.startswith("this line")]
    assert found[several[0]]["repeated"] is None
    assert found[several[1]]["text"] == "short"
    assert found[15]["text"] is None and found[0]["text"] == rows[0][1]
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_short_lines_go_if_they_are_equal(spark):
    texts = ["Part 1\n\nall rights  reserved\nyes", "Part 2\n\nAll rights reserved\nno\nPART 1\n", "yes\nno"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(df).collect()}
    assert found == {0: texts[0], 1: "Part 2\n\nno\n", 2: ""}


def test_nearly_equal_lines_go(spark):
    rng = random.Random(8)
    lines = [sentence(rng, 80) for _ in range(60)]
    changed = [line.rsplit(" ", 1)[0] + " changed" for line in lines]
    df = spark.createDataFrame(list(enumerate(lines + changed)), "doc_id long, text string")
    gone = {r["doc_id"] for r in line_dedup.repeated_lines(df).collect()}
    assert gone == set(range(60, 120))


def test_lines_at_the_edit_limit_go_as_in_brute_force(spark):
    rng = random.Random(9)
    lines = [[sentence(rng, 1) for _ in range(rng.randint(10, 120))] for _ in range(200)]
    for line in list(lines):
        edited = list(line)
        for at in rng.sample(range(len(line)), line_dedup.allowed_edits(len(line))):
            edited[at] = rng.choice([f"{edited[at]} new{at}", f"new{at}", f"new{at}", ""])
        lines.append(" ".join(edited).split())
    ids = {word: i for i, word in enumerate(sorted({word for line in lines for word in line}))}
    coded = [np.array([ids[word] for word in line]) for line in lines]
    similar = {j for j in range(len(lines)) if any(line_dedup.similar_enough(coded[i], coded[j]) for i in range(j))}
    assert len(similar) >= 190
    df = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    gone = {r["doc_id"] for r in line_dedup.repeated_lines(df).collect()}
    assert gone <= similar and len(gone) >= 0.98 * len(similar)


def test_blocks_of_lines_are_shuffled_once(spark):
    width = line_dedup.SKETCH_BYTES + line_dedup.CHECK_BYTES * line_dedup.BLOCKS
    alone, twice = bytes(range(width)), bytes(width)
    classes = spark.createDataFrame([(1, twice), (2, alone), (3, twice)], "id long, sketch binary")
    shared = line_dedup.shared_blocks(classes)
    assert sorted((r["id"], r["n"]) for r in shared.collect()) == [(1, 2)] * line_dedup.BLOCKS + [(3, 2)] * line_dedup.BLOCKS
    assert shared._jdf.queryExecution().sparkPlan().toString().count("Scan") == 1
    assert shared._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def test_edit_similarity_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        one = [rng.randint(0, 5) for _ in range(rng.randint(8, 30))]
        other = list(one)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(other))
            other[at : at + rng.randint(0, 1)] = [rng.randint(0, 5)] * rng.randint(0, 1)
        cost = list(range(len(other) + 1))
        for i, x in enumerate(one, 1):
            last, cost[0] = cost[0], i
            for j, y in enumerate(other, 1):
                last, cost[j] = cost[j], min(cost[j] + 1, cost[j - 1] + 1, last + (x != y))
        assert line_dedup.similar_enough(np.array(one), np.array(other)) == (cost[-1] <= int(0.1 * max(len(one), len(other)) + 1e-9))


def test_links_join_what_all_alike_pairs_join():
    rng = np.random.default_rng(4)
    for _ in range(100):
        tasks = np.sort(rng.integers(0, 6, 40))
        second = (rng.random(40) < 0.4) & (tasks % 2 == 1)
        second = second[np.lexsort((second, tasks))]
        table = rng.random((40, 40)) < 0.1
        a, b = alike_links(tasks, second, lambda a, b: table[a, b])
        assert table[a, b].all() and (tasks[a] == tasks[b]).all()
        joined, wanted = Forest(40), Forest(40)
        for x, y in zip(a.tolist(), b.tolist()):
            joined.join(x, y)
        for x in range(40):
            for y in range(x + 1, 40):
                halves = second[tasks == tasks[x]].any()
                if tasks[x] == tasks[y] and table[x, y] and (not halves or second[x] != second[y]):
                    wanted.join(x, y)
        assert [joined.root(x) for x in range(40)] == [wanted.root(x) for x in range(40)]


def test_runs_stay_whole_over_batches():
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 5]
    for size in (1, 2, 3, 4, 20):
        batches = pa.Table.from_pydict({"k": keys}).to_batches(max_chunksize=size)
        tables = [table["k"].to_pylist() for table in whole_runs(iter(batches), "k")]
        assert sum(tables, []) == keys
        assert all(one[-1] != other[0] for one, other in zip(tables, tables[1:]))


def test_tokens_match_the_library_and_decode(documents, rows):
    spec = tokenizer_spec()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    encoded = bpe.encode_documents(documents, spec).withColumn("back", bpe.decoded_text("token_ids", spec)).collect()
    for row in encoded:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["back"] == library.decode(ids, skip_special_tokens=False)
    odd = ["a<|endoftext|>b it's", "ΟΔΟΣ İ", "éa ́b", "a\x1cb\x85c　d", "日本語 한국어", "👩‍👧 ½ ﬁ", "don't 3.14"]
    encoder = bpe.FragmentEncoder(spec, cache_bytes=1000)
    want = [np.array(x.ids, "<u4").tobytes() for x in library.encode_batch(odd, add_special_tokens=False)]
    assert encoder.encode([x.encode() for x in odd]) == want


def test_many_long_words_without_white_space(documents, empty):
    spec = tokenizer_spec()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcdeé/日") for _ in range(5000)) for _ in range(40)]
    encoder = bpe.FragmentEncoder(spec, cache_bytes=100_000)
    want = [np.array(x.ids, "<u4").tobytes() for x in library.encode_batch(texts, add_special_tokens=False)]
    for some in range(0, 40, 10):
        assert encoder.encode([x.encode() for x in texts[some : some + 10]]) == want[some : some + 10]
        assert encoder.used_bytes < 100_000 + 10 * 100_000
    for row in documents.select("text", bpe.round_trip("text", spec).alias("found")).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["found"]["token_ids"], "<u4").tolist() == ids
        assert row["found"]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, spec).count() == 0


def test_language_model_counts_and_gain(documents, rows, empty):
    learn = F.col("doc_id") % 3 != 1
    scored = {r["doc_id"]: r for r in lm_scoring.score_documents(documents.withColumn("learn", learn)).collect()}
    counts = Counter(w for row in rows if row[0] % 3 != 1 for w in [*words(row[1]), b""])
    total = sum(counts.values())
    for row in rows:
        own, found = [*words(row[1]), b""], scored[row[0]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert found["base_score"] == pytest.approx(base)
        assert (found["n_tokens"], found["n_known"], found["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
    held_out = [r for i, r in scored.items() if i % 3 == 1]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert lm_scoring.score_documents(empty.withColumn("learn", F.lit(True))).count() == 0


def test_language_model_knows_which_word_follows(spark):
    verse = "the cat sat on a mat while my dog ate some fish".split()
    shuffled = verse[::2] + verse[1::2]
    texts = [(i, " ".join(verse[i % 4 :] + verse[: i % 4]), True) for i in range(40)]
    texts += [(100, " ".join(verse), False), (101, " ".join(shuffled), False)]
    scored = lm_scoring.score_documents(spark.createDataFrame(texts, "doc_id long, text string, learn boolean"))
    found = {r["doc_id"]: r for r in scored.collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"])
    assert found[100]["score"] > found[101]["score"] + 5


def test_chances_of_all_followers_add_up(spark):
    learned = [(-1 - i, f"a {'b' if i % 3 else 'c'} a d{i % 4} b", True) for i in range(60)]
    words = ["a", "b", "c", "d0", "d1", "d2", "d3", "unseen"]
    n = len(words)
    asked = ["", *words, *(f"{u} {w}" for u in words for w in words)]
    texts = learned + [(i, text, False) for i, text in enumerate(asked)]
    scored = lm_scoring.score_documents(spark.createDataFrame(texts, "doc_id long, text string, learn boolean"))
    score = np.array([r["score"] for r in scored.filter("doc_id >= 0").orderBy("doc_id").collect()])
    # Each word's chances, scaled by its chance to end a text. That leaves the eigenvalues as they are,
    # of which the largest is 1 if the chances of what follows each word add up to 1.
    scaled = np.ones((n + 1, n + 1))
    scaled[0] = 10 ** score[: n + 1]
    scaled[1:, 1:] = 10 ** (score[n + 1 :].reshape(n, n) - score[1 : n + 1, None])
    assert max(abs(np.linalg.eigvals(scaled))) == pytest.approx(1, abs=1e-6)


def test_busy_words_have_several_rooms():
    hashes = np.sort(np.append(0, np.random.default_rng(1).integers(1, 1 << 63, 500))).astype(np.uint64)
    common = lm_scoring.Common(hashes[:2], np.array([3 * lm_scoring.ROOM_CUSTOMERS, 9]), np.array([0.1, 0.1]), 1e-7)
    tokens = np.random.default_rng(2).integers(0, 501, 50_000)
    pairs = lm_scoring.word_pairs(hashes, tokens, common)
    assert (pairs.second[pairs.of_token] == tokens).all()
    assert (pairs.first[pairs.of_token] == np.append(0, tokens[:-1])).all()
    assert (pairs.shares == 4).sum() == 4 and len(pairs.rooms) == len(set(np.append(0, tokens[:-1]).tolist())) + 3


def test_quality_measures_match_plain_python(rows):
    for row in rows:
        text, own = row[1] or "", [w.decode() for w in words(row[1], lower=False)]
        windows = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        uses = Counter(windows)
        covered = {i + k for i, window in enumerate(windows) if uses[window] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        found = quality.text_features(pa.array([row[1]], pa.string()))
        assert {k: int(v[0]) for k, v in found.items()} == {
            "n_words": len(own), "word_chars": sum(map(len, own)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
        }


def test_quality_verdicts(documents, rows, empty):
    found = {r["doc_id"]: r for r in quality.judge_documents(documents).collect()}
    assert len(found) == len(rows)
    assert found[0]["kept"] and not found[15]["kept"] and not found[len(rows) - 1]["kept"]
    assert quality.judge_documents(empty).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(2)
    alphabets = {"xx": "aeioklm", "yy": "uzrstäö"}  # two made-up languages
    write = lambda lang, n: " ".join("".join(rng.choice(alphabets[lang]) for _ in range(5)) for _ in range(n))
    learned = [(i, write(lang, 60), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    tagger = language_id.fit_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    tests = [(0, write("xx", 40)), (1, write("yy", 40)), (2, None), (3, "12 !"), (4, ""), (5, write("xx", 30) + " " + write("yy", 10))]
    df = spark.createDataFrame(tests, "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in language_id.identify(df, tagger).collect()}
    assert [found[i][0] for i in range(6)] == ["xx", "yy", "und", "und", "und", "xx"]
    spans = df.filter("doc_id = 5").select(language_id.language_shares("text", tagger, with_spans=True)).first()[0]["spans"]
    assert [s["lang"] for s in spans] == ["xx", "yy"] and abs(spans[0]["n_words"] - 30) <= 1


def test_languages_with_only_short_or_only_long_texts(spark, empty):
    rng = random.Random(5)
    alphabets = {"xx": "aeioklm", "yy": "uzrstäö", "zz": "日本語中文字"}  # made-up languages
    write = lambda lang, n, size=5: " ".join("".join(rng.choice(alphabets[lang]) for _ in range(size)) for _ in range(n))
    texts = [("xx", write("xx", 4000)) for _ in range(5)] + [("yy", write("yy", 3)) for _ in range(60)] + [("zz", write("zz", 1, 30)) for _ in range(60)]
    learned = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(texts)], "doc_id long, text string, lang string")
    tagger = language_id.fit_languages(learned)
    tests = [(i, write(lang, n, size)) for i, (lang, n, size) in enumerate([("xx", 3, 5), ("xx", 5000, 5), ("yy", 40, 5), ("zz", 1, 25)])]
    found = language_id.identify(spark.createDataFrame(tests, "doc_id long, text string"), tagger).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["xx", "xx", "yy", "zz"]
    nothing = language_id.fit_languages(empty)
    assert nothing.labels == ["und"] and language_id.identify(empty, nothing).count() == 0


def test_mix_meets_its_targets(documents, rows, empty):
    sized = documents.withColumn("size", source_mix.word_count("text"))
    found = source_mix.mix_sources(sized).select("row.*", "source_size", "target", "taken", "positions").collect()
    assert len(found) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in found)
    assert sum({r["source"]: r["target"] for r in found}.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    order = source_mix.training_order(source_mix.mix_sources(sized)).collect()
    assert [r["position"] for r in order] == sorted(p for r in found for p in r["positions"])
    assert source_mix.mix_sources(empty.withColumn("size", F.lit(0).cast("long"))).count() == 0


def test_mix_goes_from_easy_to_hard(spark):
    # Both texts are made up for this test.
    easy, hard = "We ran to the sea. It was hot. " * 9, "Constitutional interpretation presupposes jurisprudential sophistication " * 9
    texts = spark.createDataFrame([(i, (hard, easy)[i % 2], f"s{i % 3}") for i in range(600)], "doc_id long, text string, source string")
    sized = texts.withColumn("size", source_mix.word_count("text"))
    mixed = source_mix.mix_sources(sized.withColumn("level", source_mix.reading_level("text", F.col("size")))).collect()
    assert {r["row"]["level"] for r in mixed if r["row"]["text"] == easy} == {1}
    assert {r["row"]["level"] for r in mixed if r["row"]["text"] == hard} == {14}
    for source in ("s0", "s1", "s2"):
        at = {text: [p for r in mixed if r["row"]["source"] == source and r["row"]["text"] == text for p in r["positions"]] for text in (easy, hard)}
        assert 0 <= min(at[easy]) < max(at[easy]) <= min(at[hard]) < max(at[hard]) <= 1
        assert len(set(at[easy])) == len(at[easy]) > 20 and len(at[hard]) > 20


def test_article_without_menus_and_comments(spark):
    page = (
        "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a href=/a>Menu</a></nav>"
        "<article><h1>Head &amp; line</h1><p>First  part,\n of it.<br>More<p>Second&nbsp;part is a sentence.</p>"
        "<div class='comments'><p>Nice one!</p></div></article><footer>&copy; Me</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    weights = html_content.fit_classifier(pages)
    texts = [r[0] for r in pages.orderBy("page_id").select(html_content.article_text("html", weights)).collect()]
    assert texts == ["Head & line\nFirst part, of it. More\nSecond part is a sentence.", "", ""]


def test_articles_of_pages_with_missing_tags_and_telling_states(spark):
    article = "<article><h1>A heading</h1><p>This sentence is the text of the page, and it is long enough.</p></article>"
    want = "A heading\nThis sentence is the text of the page, and it is long enough."
    pages = [  # made-up pages
        f"<html><head><title>T</title><meta charset=utf-8><body>{article}</body></html>",
        f"<head><title>T</title>{article}",
        f"<html><head></head><body class='has-sidebar share-open'>{article}<aside>More</aside></body></html>",
        f"<body><div class='page no-sidebar'>{article}</div><div class=sidebar><p>Elsewhere on this site.</p></div>",
        f"<body class='menu'><div class='widget'><main>{article}</main></div><footer>Imprint</footer>",
        f"<body>{'<nav><a href=/>Menu</a></nav>' * 3000}{article}",
    ]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    weights = html_content.fit_classifier(df)
    assert [r[0] for r in df.orderBy("page_id").select(html_content.article_text("html", weights)).collect()] == [want] * len(pages)
    assert html_content.fit_classifier(df.limit(0)).tolist() == html_content.START.tolist()


def test_cheapest_labels_match_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        gain = [rng.uniform(-2, 2) for _ in range(6)]
        links = [(i, j, rng.uniform(0, 1)) for i in range(6) for j in range(i) if rng.random() < 0.5]
        cost = lambda labels: sum(w for i, j, w in links if labels[i] != labels[j]) - sum(g for g, c in zip(gain, labels) if c)
        best = min(cost([bool(n >> k & 1) for k in range(6)]) for n in range(64))
        assert cost(html_content.cheapest_labels(gain, links)) == pytest.approx(best)


def test_secrets_are_told_from_long_numbers(spark):
    rng = random.Random(6)
    # Made-up credentials and card-like numbers.
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(20))
    number = lambda: "".join(rng.choice("0123456789") for _ in range(16))
    texts = [(i, f"some words password={secret()} and then" if i % 2 else f"the card number {number()} was used", None) for i in range(80)]
    texts += [(100, None, None), (101, "", "a/b")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, path string")
    labelled = secret_scan.find_candidates(documents).filter("doc_id < 40").withColumn("is_secret", F.col("doc_id") % 2 == 1)
    found = secret_scan.scan_secrets(documents, labelled).collect()
    assert len(found) == 80 and all(r["is_secret"] == (r["doc_id"] % 2 == 1) for r in found)


def test_all_long_runs_of_a_word_are_candidates(spark):
    # Made-up credentials.
    texts = ["set DATABASE_PASSWORD=Tr0ub4dor3xyz now", '{"id":"a1b2c3d4e5f6","token":"0123456789abcdef"}']
    documents = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, path string")
    found = {r["candidate"]: r["ahead"] for r in secret_scan.find_candidates(documents).collect()}
    assert found == {
        "Tr0ub4dor3xyz": "DATABASE_PASSWORD=", "a1b2c3d4e5f6": '{"id":"', "0123456789abcdef": 'a1b2c3d4e5f6","token":"',
    }


def test_rare_secrets_are_learned_beside_many_false_positives(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "MAX_LABELLED", 20)
    # Made-up credentials and card-like numbers.
    texts = [(i, f"password={i:x}fedcba98765432" if i % 40 == 0 else f"card number {10**15 + i}", None) for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, path string")
    labelled = secret_scan.find_candidates(documents).withColumn("is_secret", F.col("doc_id") % 40 == 0)
    found = secret_scan.scan_secrets(documents, labelled).collect()
    assert {r["doc_id"] for r in found if r["is_secret"]} == set(range(0, 400, 40))
