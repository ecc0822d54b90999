"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ctrflow.llm import (
    decontamination,
    language,
    near_duplicates,
    pieces,
    repeats,
    token_counts,
    token_files,
    toxicity,
    url_templates,
    vector_search,
)
from ctrflow.llm.text import byte_column
from ctrflow.llm.tokens import Encoder, tokenizer_file
from ctrflow.session import work_path


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark, prose, odd_docs):
    sounds = {"aa": ("ta", "ka", "ra", "ma"), "ee": ("se", "le", "ne", "pe"), "oo": ("zo", "wo", "bo", "go")}
    rows = [(i, prose(i, 30, sounds[k]), k) for i, k in enumerate(list(sounds) * 40)]
    docs = table(spark, rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter("doc_id < 60"))
    found = language.identify_languages(docs.filter("doc_id >= 60"), model).collect()
    assert all(r.lang_pred == r.lang for r in found)
    odd = {r.doc_id: r for r in language.identify_languages(odd_docs, model).collect()}
    assert odd[0].lang_pred == odd[1].lang_pred == odd[6].lang_pred == "und" and odd[0].score == 0
    empty = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, empty).collect()} == {"und"}


def test_codewords_are_apart():
    for classes in (2, 4, 12):
        codes = language.codewords(classes).astype(int)
        apart = (codes.shape[1] - codes @ codes.T) // 2
        assert apart[~np.eye(classes, dtype=bool)].min() >= 1


def test_toxic_texts_score_high(spark, prose, odd_docs):
    rows = [(i, prose(i, 40) + (" vexling" if i % 4 == 0 else "") + (" grubnose" if i % 8 == 0 else "")) for i in range(400)]
    docs = table(spark, rows)
    labels = table(spark, [(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i].predicted == int(i % 4 == 0) for i in range(300, 400))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_docs, model).collect())
    nothing = toxicity.learn_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.0}


def test_toxic_words_are_found_beside_any_mark_and_without_spaces(spark, prose):
    # The words and sentences are made up for the test.
    bad = ["vexling", "\u6076\u8bcd", "\u0e0b\u0e27\u0e22\u0e21\u0e32\u0e01"]
    signs = [chr(c) for c in range(0x4E00, 0x4E80)], [chr(c) for c in range(0x0E01, 0x0E0A)]
    def text(i, word):
        plain = prose(i, 20)
        han, thai = ("".join(s[(i * 7 + k * k) % len(s)] for k in range(30)) for s in signs)
        return f"{plain} {word} {plain}" if word.isascii() else (han if word == bad[1] else thai) + word + (han if word == bad[1] else thai)
    rows = [(i, text(i, bad[i % 3]) if i % 2 else prose(i, 40) + text(i, bad[i % 3]).replace(bad[i % 3], "")) for i in range(600)]
    model = toxicity.learn_toxicity(table(spark, rows), table(spark, [(i, i % 2) for i in range(600)], "doc_id long, toxic int"))
    toxic = ["\u00a1vexling!", "\u201cvexling\u201d", "word\u2014vexling", "\u00ab\u00a0vexling\u00a0\u00bb", "\u2764\ufe0fvexling",
             "\u4e00vexling\u4e00", text(1001, bad[1]), text(1002, bad[2])]
    clean = [t.replace(b, "") for t in toxic for b in bad if b in t] + ["xvexling", "\u00e9vexling"]
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table(spark, list(enumerate(toxic + clean))), model).collect()}
    assert [found[i] for i in range(len(found))] == [1] * len(toxic) + [0] * len(clean)


def test_word_marks_do_not_depend_on_blocks(monkeypatch):
    texts = ["\u0301abc d\u0301ef", "", "\u4e00\u4e01abc\u0e01\u0e34x", "\u00e9t\u00e9 \U0001F600\ufe0fword", "abcdefghijkl", "m"]
    data, bounds = byte_column(pa.array(texts))
    def marks():
        return sorted((row, *found) for rows, all_ in toxicity.word_marks(data, bounds) for row, found in zip(rows.tolist(), all_.tolist()))
    whole = marks()
    assert Counter(row for row, *_ in whole) == {0: 2, 2: 5, 3: 2, 4: 1, 5: 1}
    for size in (1, 2, 3, 5, 7):
        monkeypatch.setattr(toxicity, "BLOCK", size)
        assert marks() == whole


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.Example.com/en/5?x", "https://www.example.com/en/1", "http://b.net/es/2#t", "http://b.net/xx/3",
            "http://x.com", "no scheme", None, "http://notcom/en/"]
    found = {r.page_id: r for r in url_templates.judge_urls(table(spark, list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [found[i].rule for i in range(8)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None, None]
    assert [found[i].verdict for i in range(3)] == ["block", "allow", "block"]
    assert (found[0].host, found[0].path, found[6].host, found[6].path) == ("a.example.com", "/en/5", "", "")
    assert {r.verdict for r in found.values()} <= {"allow", "block"}


def test_pages_without_a_rule_do_not_inherit_blocks(spark):
    rules = [("block", "net", "/es/"), ("block", "net", "/7/"), ("block", "net", "/part3/bad/")]
    ruled = [f"http://a.net/{start}/{i}" for start in ("es", "7", "part3/bad") for i in range(30)]
    free = [f"http://a.net/part{i}/{k}" for i in range(40) for k in ("1", "bad/2", "es/x")] + ["http://a.net/8/1", "http://a.net/es"]
    found = {r.page_id: r for r in url_templates.judge_urls(
        table(spark, list(enumerate(ruled + free)), "page_id long, url string"), rules).collect()}
    want = ["block" if r in ruled or "/part3/bad/" in r else "allow" for r in ruled + free]
    assert [found[i].verdict for i in range(len(found))] == want
    assert len({found[i].template for i in range(len(ruled), len(found))}) < 20


def test_known_urls_block_a_bad_template_and_leave_its_siblings(spark):
    pages = [f"https://a.org/{part}/{name}" for part in ("offers", "news", "about") for name in ("701", "702", "x/703")]
    pages += ["https://b.org/offers/701", "http://a.net/es/1"]
    known = [(f"https://a.org/offers/{i}", True) for i in range(40)] + [(f"https://a.org/news/{i}", i == 3) for i in range(40)] \
        + [("https://a.org/about/1", None), (None, True), ("http://a.net/es/1", False)]
    found = {r.page_id: r for r in url_templates.judge_urls(
        table(spark, list(enumerate(pages)), "page_id long, url string"), known=table(spark, known, "url string, blocked boolean")).collect()}
    want = ["block" if u in ("https://a.org/offers/701", "https://a.org/offers/702", "http://a.net/es/1") else "allow" for u in pages]
    assert [found[i].verdict for i in range(len(pages))] == want
    assert found[0].template == "/offers/*" and found[0].rule is None


def test_templates_that_are_bad_on_several_hosts_are_blocked_on_others(spark):
    rules = [("block", "com", "/win/"), ("allow", "com", "/")]
    pages = [f"http://{host}.com/{part}/{i}" for host in "abc" for part in ("win", "news") for i in range(9)]
    free = ["http://x.org/win/5", "http://x.org/news/5", "http://x.org/other/5"]
    found = {r.page_id: r for r in url_templates.judge_urls(
        table(spark, list(enumerate(free + pages)), "page_id long, url string"), rules).collect()}
    assert [found[i].verdict for i in range(3)] == ["block", "allow", "allow"]
    assert found[0].rule is None


def plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, prose, odd_docs):
    texts = [prose(i // 4, 120) + (f" end{i}" if i % 4 else "") for i in range(80)] + ["", None, "a b"]
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.filter("doc_id is null").count() == 1


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark, prose):
    rows = [(7, prose(1, 60))] * 3 + [(None, prose(2, 60))] * 3 + [(None, prose(3, 60)), (9, prose(3, 60)), (8, prose(3, 60)), (8, prose(4, 60))]
    kept = near_duplicates.keep_one_of_each(table(spark, rows))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[3], rows[8], rows[9]])
    assert {r.n_removed for r in repeats.remove_repeats(kept).collect()} == {0}


def test_crowded_groups_are_parted_without_losing_links(spark):
    base = 0x0123456789ABCDEF
    rows = [(base ^ (1 << i % 50) ^ (1 << (i * 7) % 50), i) for i in range(300)]
    links = near_duplicates.link_near(table(spark, rows, "fingerprint long, doc long"), crowd=20).collect()
    group = {i: i for i in range(300)}
    for _ in range(20):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert set(group.values()) == {0}


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file()


def test_pieces_of_text_encode_like_the_whole(tokenizer, odd_docs, prose):
    texts = [r.text or "" for r in odd_docs.collect()] + [
        "a  b", " a\n b", "x.\n\n\nY", "don't, x's.", "a <|endoftext|> b", "\x1c! \x1c a", "1, 2.", "_a_ $$ b\t", prose(1, 200)]
    encoder = Encoder(*tokenizer)
    assert encoder.encode(texts) == encoder.whole(texts)


def test_token_files_round_trip(spark, tokenizer, odd_docs):
    path = work_path(spark, "token-files")
    token_files.write_token_files(odd_docs, tokenizer, path, shard_tokens=50)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    encoder, start = Encoder(*tokenizer), 0
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda i: (i is not None, i))
    for row in found:
        ids = encoder.whole([texts[row.doc_id]])[0] + bytes(4)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_wavelet_matrix_answers_like_the_plain_array():
    ids = np.random.default_rng(1).integers(0, 300, 5000).astype(np.uint16)
    made = token_files.WaveletMatrix.build(ids, 16)
    places = np.flatnonzero(ids == 7)
    assert (made.tokens() == ids).all() and [made.access(i) for i in range(0, 5000, 99)] == ids[::99].tolist()
    assert made.count(7) == len(places) and made.count(7, 2500) == (places < 2500).sum() and made.count(9999) == 0
    assert [made.find(7, n) for n in range(len(places))] == places.tolist()


def test_token_counts_come_from_the_cache_the_second_time(spark, tokenizer, odd_docs):
    cache = work_path(spark, "counts")
    first = sorted(token_counts.count_tokens(odd_docs, tokenizer, cache).collect(), key=str)
    stored = spark.read.parquet(cache).count()
    assert stored == len({r.text or "" for r in odd_docs.collect()})
    assert sorted(token_counts.count_tokens(odd_docs, tokenizer, cache).collect(), key=str) == first
    assert spark.read.parquet(cache).count() == stored


def test_passages_equal_brute_force(spark, prose, odd_docs):
    items = [(1, prose(1, 14)), (2, "Short One"), (3, None), (10, prose(1, 14)), (4, "")]
    texts = [prose(1, 14).upper() + "!", "x " + " ".join(prose(1, 14).split()[2:12]), "a short one, short one", prose(2, 50), None, ""]
    bench = table(spark, items, "item_id long, text string")
    docs = table(spark, list(enumerate(texts)) + [(None, texts[0])] * 2)
    found = {r.doc_id: r for r in decontamination.find_passages(docs, bench).collect()}
    # A table of windows too large to broadcast gives the same rows.
    def rows(limit):
        return sorted(str((r.doc_id, r.n_words, r.n_hit, sorted(r["items"]), r.spans))
                      for r in decontamination.find_passages(docs, bench, broadcast_rows=limit).collect())
    assert rows(0) == rows(200_000) and len(rows(0)) == len(texts) + 2
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    for i, text in enumerate(texts):
        words, hit, named = split((text or "").lower()), set(), set()
        for item, passage in items:
            want = split((passage or "").lower())
            size = min(10, len(want))
            for k in range(len(want) - size + 1 if want else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == want[k:k + size]:
                        hit |= set(range(at, at + size))
                        named.add(item)
        assert (found[i].n_words, found[i].n_hit, set(found[i]["items"])) == (len(words), len(hit), named)
    assert decontamination.drop_contaminated(odd_docs, bench).count() == odd_docs.count()


def test_settled_rows_carry_nothing_but_their_place():
    digit, right = np.array([5, 5, 5, 9], np.uint64), np.array([7, 7, 8, 7], np.uint64)
    place = np.arange(4)
    rows = repeats.packed(digit, np.zeros(4, np.uint64), right, place, place, done=np.array([False, False, False, True])).to_pylist()
    settled = [r for r in rows if r["state"] == repeats.SETTLED]
    assert len(settled) == 2 and all(r["apart"] == r["left"] == r["right"] == 0 for r in settled)
    assert sorted((r["spot"] ^ r["apart"], r["right"]) for r in rows if r not in settled) == [(5, 7), (5, 8)]


def test_repeats_equal_brute_force(spark, prose):
    shared = prose(5, 60)
    texts = [prose(1, 50) + shared, shared[3:] + prose(2, 50), prose(3, 80), prose(3, 80), "ab" * 150, None, "", shared[:199],
             prose(4, 30) + shared[40:250] + prose(6, 30), "é" * 130]
    cut = {r.doc_id: r for r in repeats.remove_repeats(table(spark, list(enumerate(texts)))).collect()}
    raw = [(t or "").encode() for t in texts]
    seen = Counter(x[k:k + 200] for x in raw for k in range(len(x) - 199))
    for i, x in enumerate(raw):
        gone = {b for k in range(len(x) - 199) if seen[x[k:k + 200]] > 1 for b in range(k, k + 200)}
        assert bytes(cut[i].kept) == bytes(c for b, c in enumerate(x) if b not in gone)
        assert (cut[i].n_removed, cut[i].n_spans) == (len(gone), sum(b - 1 not in gone for b in gone))


def test_many_different_neighbours_of_one_passage(spark, prose):
    shared = prose(5, 40)[:210]
    texts = [prose(100 + i, 6) + shared + prose(900 + i, 6) for i in range(150)]
    cut = repeats.remove_repeats(table(spark, list(enumerate(texts)))).collect()
    assert all(r.n_removed >= 210 and shared.encode() not in bytes(r.kept) for r in cut)


def test_piece_ids_restore_their_text(spark, tokenizer, odd_docs, prose):
    model = tokenizer_file("piece_bpe_32k.model")[1]
    docs = odd_docs.select("doc_id", "text").unionAll(table(spark, [(50, prose(1, 300)), (51, "▁ and  spaces "),
                                                               (52, " " * 450 + "x1,y" + "z" * 450)]))
    found = pieces.decode_pieces(pieces.encode_pieces(docs, model, block_bytes=2000), model).collect()
    assert len(found) == docs.count() and all(r.decoded == r.text for r in found)


def test_long_words_take_the_best_way_over_their_whole_length(spark, tokenizer):
    model = tokenizer_file("piece_bpe_32k.model")[1]
    known, zero = pieces.vocabulary(model), pieces.first_byte(model)
    def best(word):
        return pieces.solve_long_word(word, dict(known), max(len(p) for p, _ in known), zero)
    texts = ["information" * 40, "=" * 777, "short", "\U0001F600\u6f22" * 9]
    found = {r.doc_id: r.ids for r in pieces.encode_pieces(table(spark, list(enumerate(texts))), model, block_bytes=100).collect()}
    assert [found[i] for i in range(4)] == [best(" " + t) for t in texts]
    assert found[0] != best(" " + texts[0][:200]) + best(texts[0][200:400]) + best(texts[0][400:])


def test_words_are_shuffled_once_and_solved_alike_in_any_portions(spark, tokenizer, monkeypatch, prose):
    monkeypatch.setattr(pieces, "HELD_EDGES", 40, raising=False)
    model = tokenizer_file("piece_bpe_32k.model")[1]
    known, zero = pieces.vocabulary(model), pieces.first_byte(model)
    words = [*sorted(set(prose(5, 80).split())), "na\u00efve", "\u6f22\U0001F600", "x"]
    encoded = pieces.encode_pieces(table(spark, list(enumerate(words * 2))), model, block_bytes=300)
    want = [pieces.solve_long_word(" " + w, dict(known), max(len(p) for p, _ in known), zero) for w in words * 2 if re.fullmatch(r"\w+", w)]
    found = {r.doc_id: r.ids for r in encoded.collect()}
    assert [found[i] for i, w in enumerate(words * 2) if re.fullmatch(r"\w+", w)] == want
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\((?:word|number)", plan.split("Initial Plan")[-1])) == 1


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None]), (904, []), (5, rows[5][1]), (None, rows[6][1])]
    vectors = table(spark, rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.search_index(vector_search.build_index(vectors, shard_rows=200), vectors.filter("vec_id % 50 = 0")).collect()
    data, hits, all_ = np.array([r[1] for r in rows], np.float32).astype(float), 0, 0
    for query in range(0, 630, 50):
        apart = np.sqrt(((data - data[query]) ** 2).sum(1))
        apart[query] = np.inf
        want = np.lexsort((np.arange(len(data)), apart))[:10].tolist()
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[0] for g in got] == list(range(1, 11)) and all(np.isclose(s, apart[i]) for _, i, s in got)
        hits, all_ = hits + len(set(want) & {g[1] for g in got}), all_ + 10
    assert hits / all_ >= 0.9
    assert vector_search.search_index(vector_search.build_index(vectors.limit(0)), vectors.limit(0)).count() == 0


def test_empty_tables(spark, tokenizer, odd_docs):
    none, bench = odd_docs.limit(0), table(spark, [], "item_id long, text string")
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert decontamination.find_passages(none, bench).count() == 0
    assert pieces.encode_pieces(none, tokenizer_file("piece_bpe_32k.model")[1]).count() == 0
    assert url_templates.judge_urls(table(spark, [], "page_id long, url string")).count() == 0


def test_digest_of_kept_bytes(spark):
    row = repeats.remove_repeats(table(spark, [(1, "short")])).first()
    assert hashlib.sha256(bytes(row.kept)).hexdigest() == hashlib.sha256(b"short").hexdigest()
