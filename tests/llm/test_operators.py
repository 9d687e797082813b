"""The corpus operators against brute-force versions, on small rows and odd ones.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import (decontaminate, jaccard, line_templates, packing, quality, secret_scan, sharding,
                         surrogates, token_files, warc)
from vitrine.llm.components import components
from vitrine.llm.tokens import WordEncoder, tokenizer_file

random.seed(5)
VOCABULARY = ["".join(random.choices("abdeiklmnorstu", k=random.randint(2, 9))) for _ in range(400)]


def words(n: int) -> list[str]:
    return random.choices(VOCABULARY, k=n)


BASE = words(200)
PASSAGE = " ".join(words(20))
TEXTS = [None, "", " \n\t ", "One", "one two three", " ".join(BASE), " ".join(BASE), " ".join(BASE[:-2] + ["x", "y"]),
         " ".join(BASE[3:] + ["z"]), "Ünï çode. 'S it's\n\n" + " ".join(words(60)), "\n".join(["same line here"] * 40),
         " ".join(words(9000)), PASSAGE, "Before it " + PASSAGE.upper() + "! and after", " ".join(words(500)) + " " + PASSAGE]
SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, key string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id and a column whose name operators use inside."""
    rows = [(i, t, f"host{i % 3}" if i % 4 else None, "en", len(t or ""), "k") for i, t in enumerate(TEXTS)]
    rows += [rows[5], (None, "no id " + " ".join(words(80)), None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def token_ids(texts):
    from tokenizers import Tokenizer
    found = Tokenizer.from_file(tokenizer_file()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in found]


def test_word_encoder_equals_the_tokenizer():
    import pyarrow as pa
    texts = [*TEXTS, "ÀÉ İstanbul ΑΣ. don't x''s 12ab $$$!  end", "क़ é ."]
    ids, bounds = WordEncoder(tokenizer_file()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == token_ids(texts)


def test_packing_places_every_piece_once(docs, none):
    rows = packing.pack_documents(docs, capacity=512, keep_ids=True).collect()
    whole = Counter()
    for doc_id, text in pairs(docs):
        ids = [*token_ids([text])[0], 1]
        for k in range(0, len(ids), 512):
            whole[doc_id, k // 512, k, np.array(ids[k:k + 512], "<u4").tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in rows) == whole
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length * 4 == len(r.ids) for r in rows)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack_documents(none).count() == 0


def test_plan_is_near_the_lower_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 700, 20_000), minlength=1001)
    plan = packing.plan_sequences(counts, 1000)
    used = plan["sequence"].max() + 1
    assert used <= 1.01 * (counts * np.arange(1001)).sum() / 1000 + 1


def test_token_files_round_trip(docs, none, scratch):
    files = token_files.write_token_files(docs, os.path.join(scratch, "a"))
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    expected = sorted(((d is not None, d or 0, np.array([*token_ids([t])[0], 2], "<u4").tobytes()) for d, t in pairs(docs)))
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in rows) == expected
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows) or rows[0].doc_id is None
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    empty = token_files.write_token_files(none, os.path.join(scratch, "b"))
    assert token_files.read_token_files(empty).count() == 0
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1])
    control, data = token_files.encode_ranks(ranks)
    assert token_files.decode_ranks(*(np.frombuffer(x, np.uint8) for x in (control, data)), 7).tolist() == ranks.tolist()


def test_warc_round_trip_and_filters(spark, scratch):
    pages = [(1, "http://a.example/x y\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "v", ""),
             (5, "w", "a\r\n\r\nb" * 40_000), (None, "n", "<p>é</p>")]
    path = os.path.join(scratch, "warc")
    warc.write_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    read = spark.read.format("warc").option("verify", "true").load(path)
    rows = {r.record_id: r for r in read.collect()}
    assert len(rows) == 6
    for page_id, _, html in pages:
        r, data = rows[f"<urn:page:{'' if page_id is None else page_id}>"], (html or "").encode()
        same = max(p or 0 for p, _, h in pages if (h or "") == (html or ""))
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if same == page_id else ("revisit", f"<urn:page:{same}>"))
        assert r.payload == (data if same == page_id else None)
    assert {r.record_id for r in read.where("record_type = 'response' and target_uri like 'w%'").collect()} == {"<urn:page:5>"}
    narrow = spark.read.format("warc").schema("record_id string, payload_bytes long").load(path)
    assert sorted(r.payload_bytes for r in narrow.collect()) == sorted(len((h or "").encode()) for _, _, h in pages)


def test_shards_have_near_equal_bytes(docs, none):
    rows = sharding.hilbert_shards(docs, shards=4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in pairs(docs))
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    assert all(sum(r.size for r in rows if r.shard == s) <= total / 4 + largest for s in range(4))
    assert sharding.hilbert_shards(none).count() == 0


def test_hilbert_curve_visits_neighbours(spark):
    points = spark.range(512).select(F.array(*[(F.shiftright("id", 3 * i) % 8).cast("int") for i in range(3)]).alias("p"))
    order = [r.p for r in points.orderBy(sharding.hilbert_index(F.col("p"), 3, 3)).collect()]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(order, order[1:]))


def test_quality_measures(docs, none):
    for r in quality.judge_documents(docs).collect():
        text = next(t for d, t in pairs(docs) if d == r.doc_id) or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        hit = {k + j for k in range(len(w) - 2) for j in range(3) if seen[tuple(w[k:k + 3])] > 1}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(hit))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 100 * len(hit) > 50 * len(w))
    assert quality.judge_documents(none).count() == 0


def test_common_lines_go_and_depleted_documents_with_them(spark):
    menu = ["Home News Contact about us", "All rights reserved by the host"]
    rows = [(i, "\n".join([menu[0], " ".join(words(60)), menu[1]]), "a") for i in range(30)]
    rows += [(100, "\n".join(menu * 6), "a"), *[(200 + i, "\n".join([" ".join(BASE[:30]), " ".join(BASE[30:90])]), "a") for i in range(20)]]
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string"), max_repeat_percent=100).collect()}
    assert set(kept) == {r[0] for r in rows} - {100}
    assert kept[0] == rows[0][1] and all(kept[i] == rows[i][1].split("\n")[1] for i in range(1, 30))
    assert kept[200] == rows[-1][1]


def test_common_lines_beside_a_long_notice_go_too(spark):
    notice, menu = " ".join(words(70)), "Home News Contact about us"
    own = [" ".join(words(60)) for _ in range(30)]
    rows = [(i, f"{menu}\n{x}\n{notice}", "a") for i, x in enumerate(own)] + [(50, f"{notice}\n{menu}", "a")]
    copied = "\n".join(" ".join(words(60)) for _ in range(8))
    rows += [(100 + i, f"{copied} {x}", "a") for i, x in enumerate(VOCABULARY[:20])]  # one near copy stays
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"),
                                       max_repeat_percent=100).collect()
    assert {r.doc_id: r.text for r in kept} == {**dict(enumerate(own)), 0: rows[0][1], 100: rows[31][1]}


def test_verdicts_equal_a_count_of_documents(spark):
    """Every measure that decides, by plain loops over the documents of each host."""
    shared = [" ".join(words(random.randint(1, 40))) for _ in range(12)]
    rows = [(i, "\n".join([*random.sample(shared, random.randint(0, 6)), " ".join(words(random.randint(5, 60)))]), f"h{i % 2}" if i % 7 else None)
            for i in range(120)]
    rows += [(200 + i, *rows[3][1:]) for i in range(9)] + rows[:2]
    plain = lambda line: " ".join(re.sub(r"\d+", "0", line.lower()).split())
    holders = {}
    for host in {r[2] for r in rows}:
        texts = {}
        for doc_id, text, own in rows:
            if own == host:
                texts[text] = min(doc_id, texts.get(text, doc_id))
        for text, doc_id in texts.items():
            for line in {plain(x) for x in text.split("\n")}:
                holders.setdefault((host, line), []).append((doc_id, text))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for r in quality.judge_documents(frame, max_share=0.2, min_left=0.5).collect():
        _, text, host = next(x for x in rows if x[0] == r.doc_id)
        n = sum(host == x for _, x in {(x[1], x[2]) for x in rows})
        common = [x for x in text.split("\n") for h in [holders[host, plain(x)]] if len(h) > 5 and len(h) > 0.2 * n and min(h)[1] != text]
        left = r.n_words - sum(len(x.split()) for x in common)
        assert r.kept == (not r.base_failed and left >= 0.5 * r.n_words), r


def test_all_pipeline_stages_with_clashing_columns(spark, scratch):
    """A clean document comes through; one of each fault goes at its stage."""
    import corpus_pipeline
    passage = " ".join(words(60))
    notice = " ".join(words(55))
    clean = [(i, " ".join(words(150))) for i in range(8)]
    rows = clean + [(20, "too short"), (21, clean[0][1] + " end"), (22, passage + " " + " ".join(words(30))),
                    (23, f"{notice}\n{' '.join(words(90))}"), (24, f"{notice}\n{' '.join(words(90))}")]
    frame = spark.createDataFrame([(*r, "s", 1, 2, 3, 4) for r in rows], "doc_id bigint, text string, source string, key int, _key int, _common int, row int")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    frame.write.parquet(f"{scratch}/documents.parquet")
    docs, gone = frame, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r.text for r in docs.collect()}
        docs = stage(spark, docs, scratch)
        assert docs.columns == frame.columns
        now = {r.doc_id: r.text for r in docs.collect()}
        gone.append(({*before} - {*now}, {i for i in now if now[i] != before[i]}))
    assert gone == [({20}, set()), (set(), {24}), ({21}, set()), ({22}, set())]
    assert {r.key for r in docs.select("key").collect()} == {1}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {*range(8), 23, 24}


def test_recurring_templates_are_dropped_but_once(spark, none):
    own = [" ".join(words(12)) for _ in range(6)]
    rows = [(i, f"{own[i]}\nPosted on day {i} by user {random.choice(VOCABULARY)} in this forum\nshort", "x") for i in range(6)]
    rows += [(10, None, "x"), (11, "", "x"), rows[3]]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string, dropped string"))
    assert out.columns == ["doc_id", "text", "dropped", "n_dropped"]
    got = {r.doc_id: r.text for r in out.collect()}
    assert got[0] == rows[0][1] and got[10] is None and got[11] == ""
    assert all(got[i] == f"{own[i]}\nshort" for i in range(1, 6))
    assert out.count() == len(rows) and line_templates.drop_recurring_lines(none).count() == 0


def test_leaves_hold_several_templates_among_prose(spark):
    name = lambda: "".join(random.choices("abcdefgh", k=12))
    lines = [x for _ in range(5) for x in (f"It was the user {name()} who wrote this reply here",
                                           f"It was the shop {name()} that sold these nice goods")]
    prose = ["It was the " + " ".join(name() for _ in range(7)) for _ in range(200)]
    rows = [(i, f"{x}\nshort") for i, x in enumerate([*lines, *prose])]
    got = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: int(2 <= i < 10) for i in range(210)}


def test_long_lines_recur_from_two_documents_on(spark):
    passage, line = " ".join(words(51)), " ".join(words(50))
    rows = [(i, f"{passage}\n{' '.join(words(90))}\n{line}") for i in range(2)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {0: rows[0][1], 1: rows[1][1].split("\n", 1)[1]}


def test_changed_passages_are_found_by_proximity(spark):
    item = [f"w{i}" for i in range(60)]
    changed = [x for i, x in enumerate(item) for x in ([f"new{i}"] if i % 12 == 5 else [x, "more"] if i % 12 == 11 else [x])]
    far = [x for w in item for x in (w, "and", "so", "on")]
    texts = [["before"] * 9 + changed, far, words(300), item[:9]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "key bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None)], "item bigint, text string")
    assert decontaminate.passages(docs, benchmark).count() == 0
    found = decontaminate.near_passages(docs, benchmark).collect()
    assert {(r.key, r.item) for r in found} == {(0, 1)}
    covered = {at for r in found for at in range(r.start, r.end + 1)}
    assert min(covered) >= 9 and len(covered) >= 55 and all(r.end - r.start < 33 for r in found)


def test_one_index_serves_several_benchmarks(docs, none, spark, scratch):
    index = decontaminate.write_index(docs, f"{scratch}/index")
    assert index.distinct().count() == docs.distinct().select(F.explode(decontaminate.words_of(F.col("text")))).count()
    texts = [r.text for r in docs.where("length(text) > 200").limit(4).collect()]
    for part in (texts[:2], texts[2:]):
        benchmark = spark.createDataFrame([(f"b{i}", t[20:180]) for i, t in enumerate(part)], "item_id string, text string")
        fresh = decontaminate.contamination(docs, benchmark)
        again = decontaminate.contamination(docs, benchmark, index=index)
        assert fresh.where("n_hit > 0").count() > 0
        assert sorted(map(str, again.collect())) == sorted(map(str, fresh.collect()))
    assert decontaminate.write_index(none, f"{scratch}/no-words").count() == 0


def test_contamination_equals_a_scan(docs, none, spark):
    items = [(1, PASSAGE), (1, PASSAGE), (2, "one, TWO"), (3, None), (4, "..."), (None, " ".join(BASE[50:70]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in decontaminate.contamination(docs, benchmark).collect():
        w, hit, found = split(next(t for d, t in pairs(docs) if d == r.doc_id)), set(), set()
        for item, text in items:
            x = split(text)
            n = min(13, len(x))
            for k in range(len(x) - n + 1 if x else 0):
                for at in range(len(w) - n + 1):
                    if w[at:at + n] == x[k:k + n]:
                        hit.update(range(at, at + n))
                        found.add(item)
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(w), len(hit), {str(i) for i in found if i is not None})
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert decontaminate.contamination(none, benchmark).count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_similar_documents_equal_all_pairs(docs, none, spark):
    rows = pairs(docs)
    for i in range(60):  # near copies of near copies
        w = list(BASE)
        for at in random.sample(range(200), random.randint(1, 5)):
            w[at] = random.choice(VOCABULARY)
        rows.append((100 + i, " ".join(w)))
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        group = [rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
        expected[doc_id, len(sets[i]), min(group, default=None)] += 1
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    for block in (1000, 7):
        found = jaccard.similar_documents(frame, block=block).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert jaccard.similar_documents(none).count() == 0
    assert {r.doc_id for r in jaccard.keep_one_of_each(frame).collect()} == {c for d, _, c in expected}


def test_repeated_rows_are_kept_once(spark):
    text, other = " ".join(BASE), " ".join(words(80))
    rows = [(1, text, "a")] * 3 + [(2, text, "a")] + [(None, other, "b")] * 4 + [(5, "", "c")] * 2
    kept = jaccard.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string, key string"))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[4], rows[8], rows[9]])


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select("id", (F.col("id") + 1).alias("next")).union(spark.createDataFrame([(90, 80)], "a long, b long"))
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_surrogates_keep_format_and_identity(spark, none):
    text = ("Mr. Smith (j.smith9@corp.test) called +1 (555) 010-9999 from 10.1.2.3, card 4111 1111 1111 1111.\n"
            "Mrs Smith wrote to J.SMITH9@CORP.TEST; call 15550109999. Господин Иванов paid 12.50 in 2024.")
    rows = [(1, text, 5), (2, "Again j.smith9@corp.test", 5), (3, None, 5), (4, "", 5), (5, "nothing here", 5), (1, text, 5)]
    out = surrogates.replace_entities(spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int"), "secret")
    got = {r.doc_id: r for r in out.collect()}
    new = got[1].text
    for old in ("Smith", "smith9", "SMITH9", "010-9999", "10.1.2.3", "4111 1111", "15550109999", "Иванов"):
        assert old not in new
    mail = re.search(r"\((\S+@\S+)\)", new)[1]
    assert got[2].text == f"Again {mail}" and mail.upper() in new
    phone = re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", new)[0]
    assert re.sub(r"\D", "", phone) in new
    assert re.search(r"Mr\. [A-Z][a-z]+n \(", new) and re.search(r"Mrs [A-Z][a-z]+na wrote", new)
    assert re.search(r"Господин [А-Я][а-я]+ paid 12\.50 in 2024\.", new)
    card = re.sub(r"\D", "", re.search(r"card ([\d ]+)", new)[1])
    assert sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(card[::-1])) % 10 == 0
    assert (got[3].text, got[4].text, got[5].text, got[5].n_replaced) == (None, "", "nothing here", 0)
    assert out.count() == 6 and surrogates.replace_entities(none, "secret").count() == 0


def test_surrogates_link_short_and_full_forms(spark):
    text = ("Mr John Smith came. Smith said: call +1 (555) 010-9999 or 555-010-9999. Mr Smith's card. SMITH left with John. "
            "Prof. Dr. Jones and Ms Jones met Dr Lee Miller The Second. The end, Miller.")
    out = surrogates.replace_entities(spark.createDataFrame([(1, text), (2, "Smith alone")], "doc_id bigint, text string"), "secret")
    got = {r.doc_id: r.text for r in out.collect()}
    name = r"([A-Z][a-z]+)"
    m = re.fullmatch(rf"Mr {name} {name} came\. {name} said: call \+1 \((\d+)\) (\d+)-(\d+) or (\d+)-(\d+)-(\d+)\. Mr {name}'s card\. "
                     rf"([A-Z]+) left with {name}\. Prof\. Dr\. {name} and Ms {name} met Dr {name} {name} {name} Second\. "
                     rf"The end, {name}\.", got[1])
    assert m, got[1]
    g = m.groups()
    assert g[1] == g[2] == g[9] == g[10].capitalize() and g[0] == g[11] and g[3:6] == g[6:9] and g[12] == g[13] and g[15] == g[17]
    assert not re.search("(?i)smith|john|jones|lee|miller|010-9999", got[1]) and got[2] == "Smith alone"


def test_surrogates_leave_dates_and_book_numbers(spark):
    same = ["2024-01-01 12:00:00", "1990-1995 2000-2005", "01.02.2024 10:00, 3/4/2021", "ISBN 978-3-16-148410-0", "ISBN: 0306406152", "in 1999 2000 2001 2002"]
    other = ["Mr J. Smith", "555-010-9999", "+49 30 1234567", "4111 1111 1111 1111", "a.b@c.d.test"]
    long = ["x" * 1_000_000, "a@b" + ".c" * 20_000, "1-" * 200_000, "A" * 500_000 + "@"]
    rows = list(enumerate([*same, *other, *long]))
    got = {r.doc_id: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").collect()}
    assert [got[i].text for i in range(len(same))] == same
    for i, text in enumerate(other, len(same)):
        assert got[i].n_replaced == 1 and got[i].text != text and len(got[i].text) > 5, text
    assert re.fullmatch(r"Mr J\. [A-Z][a-z]+", got[len(same)].text) and got[len(same) + len(other)].text == long[0]


def test_surrogates_never_collide(spark):
    entities = spark.range(3000).select(F.lit("latin male").alias("kind"), F.col("id").cast("string").alias("plain"))
    few = entities.union(spark.range(80).select(F.lit("email"), F.concat(F.char(97 + F.col("id") % 26), F.floor(F.col("id") / 26).cast("string"), F.lit("@a.test"))))
    found = surrogates.assign_surrogates(few, "k").collect()
    assert len(found) == 3080 == len({(r.kind, r.surrogate) for r in found}) == len({(r.kind, r.plain) for r in found})


def test_scan_finds_short_assigned_values(spark):
    text = ("password = \"hunter2abc\" and api_key: 'k9', DB_PASSWORD=correct-horse; token=0123456789abcdef0123 "
            "then build-0123456789-abcdef but no passwords here")
    found = secret_scan.scan(spark.createDataFrame([(1, text, "a")], "doc_id bigint, text string, source string")).collect()
    assert [(r.before, r.value) for r in found] == [
        ("password", "hunter2abc"), ("api_key", "k9"), ("db_password", "correct-horse"), ("token", "0123456789abcdef0123"),
        ("then", "build-0123456789-abcdef")]
    assert all(text[r.start:].startswith(r.value) for r in found)


def test_forest_removes_false_findings(spark, none):
    hexa = lambda n: "".join(random.choices("0123456789abcdef", k=n))
    rows = []
    for i in range(400):
        secret = i % 2
        value = f'token = "{hexa(40)}"' if secret else f"build-{random.choice(VOCABULARY)}-{random.choice(VOCABULARY)}-release-{i:04d}"
        rows.append((i, " ".join(words(5)) + f" {value} " + " ".join(words(5)), f"host{i % 5}", secret))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, label int")
    labelled = secret_scan.scan(frame.where("doc_id < 200")).join(frame.select("doc_id", "label"), "doc_id")
    held_out = secret_scan.find_secrets(frame.where("doc_id >= 200"), labelled).collect()
    assert len(held_out) == 200 and sum(r.secret == bool(r.doc_id % 2) for r in held_out) >= 196
    assert secret_scan.find_secrets(none, labelled).count() == 0
    assert all(r.secret for r in secret_scan.find_secrets(frame, labelled.limit(0)).collect())


def test_surrogates_are_joined_without_a_broadcast_of_all_texts(spark):
    """The text is made up for the test."""
    from vitrine.llm.surrogates import replace_entities
    docs = spark.createDataFrame([("a", "Write to jo@mail.test")], "doc_id string, text string")
    plan = replace_entities(docs, "key")._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=merge)" in plan.split("\n")[1]
