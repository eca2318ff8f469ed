"""Operators that compare documents, against brute force, and the pipeline on small rows."""

import random
import re

import corpus_pipeline
import numpy as np
import pytest
from boardlens.llm import decontaminate, licenses, line_dedup, mixing, simhash
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, prose


def groups_within(values, max_bits):
    """Smallest member reachable over small distances, by comparing all pairs."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_trie_join_finds_the_groups_of_all_pairs():
    pick = random.Random(3)
    values = {pick.getrandbits(64) for _ in range(15)}
    for center in list(values):
        for _ in range(12):
            other = center
            for _ in range(pick.randint(1, 6)):
                other ^= 1 << pick.randrange(64)
            values.add(other)
    values = sorted(values)
    for block in (5, 1 << 17):
        join = simhash.TrieJoin(np.array(values, np.uint64), 3, block)
        group = join.run_from(np.array([0]), np.array([len(values)]), 0)
        assert [values[g] for g in group] == [groups_within(values, 3)[v] for v in values]


@pytest.mark.parametrize("bucket_rows", [1 << 18, 3])
def test_hot_buckets_are_split_without_loss(spark, bucket_rows):
    values = [(1 << 40) + (1 << i) for i in range(12)] + [5, 7, 1 << 62]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.near_fingerprints(table, 3, bucket_rows).collect()
    want = groups_within(values, 3)
    label = {v: v for v in values}
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == want


def test_near_duplicates_of_odd_rows(spark):
    base = prose(9, 400)
    docs = documents(spark, [*odd_texts(), (30, base), (31, base.upper()), (32, base + " end"), (33, prose(10, 400))])
    rows = simhash.near_duplicate_groups(docs).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == docs.count()
    assert (group[1], group[2], group[3]) == (1, 1, 1) and (group[30], group[31], group[33]) == (30, 30, 33)
    assert all(len(r.fingerprint) == 16 for r in rows)
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted({g if i else -1 for i, g in group.items()})
    assert kept.columns == ["doc_id", "text", "lang", "source", "kept", "row"] or set(kept.columns) == set(docs.columns)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_near_copy_stays_where_ids_repeat_or_lack(spark):
    base, other = prose(20, 400), prose(21, 400)
    docs = documents(spark, [(1, base), (2, base + " end"), (2, other), (None, base + " fin"), (3, prose(22, 400)), (3, prose(22, 400) + " end")])
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == [(1, base), (2, other), (3, prose(22, 400))]


def test_one_of_equal_rows_stays_with_its_map_columns(spark):
    texts = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 60)), (3, prose(2, 60)), (3, prose(2, 60)), (4, prose(3, 60))]
    docs = documents(spark, texts).withColumn("tags", F.create_map(F.lit("row_hash"), F.col("lang")))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.tags["row_hash"]) for row in kept.collect()) == [(1, "en"), (3, "en"), (4, "en")]


def without_repeated_lines(texts, n):
    """Every window of n worded lines that an earlier place has goes, with the blank lines inside a run."""
    worded = {i: [(k, x) for k, x in enumerate((t or "").split("\n")) if re.search(r"[^ \t\x0B\f\r]", x)] for i, t in texts}
    seen, left = set(), {}
    for i, text in sorted(texts):
        lines, gone = worded[i], set()
        for p in range(len(lines) - n + 1):
            window = tuple(x for _, x in lines[p : p + n])
            if window in seen:
                gone.update(range(p, p + n))
            seen.add(window)
        cut = {k for p in gone for k in range(lines[p][0], lines[p + 1][0] if p + 1 in gone else lines[p][0] + 1)}
        left[i] = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in cut)
    return left


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_repeated_line_runs_go_but_for_the_first(spark, min_lines):
    pick = random.Random(min_lines)
    texts = [(i, "\n".join(pick.choice(["a", "b", "c", "", f"only {i}"]) for _ in range(pick.randint(0, 25)))) for i in range(25)]
    texts += [(40, None), (41, "a\nb\nc"), (42, texts[3][1])]
    rows = line_dedup.drop_repeated_runs(documents(spark, texts), min_lines).collect()
    assert {r.row.doc_id: r.row.text for r in rows} == without_repeated_lines(texts, min_lines)
    odd = documents(spark, odd_texts())
    assert line_dedup.drop_repeated_runs(odd).count() == odd.count()


def test_a_long_line_repeated_alone_goes(spark):
    long, short = prose(80, 50), prose(81, 49)
    texts = [(i, f"only {i}\n{long}\nand {i}\n{short}\nend {i}") for i in range(3)]
    rows = line_dedup.drop_repeated_runs(documents(spark, texts)).collect()
    assert {r.row.doc_id: r.row.text for r in rows} == {
        i: text if i == 0 else text.replace(f"{long}\n", "") for i, text in texts}


def test_benchmark_items_are_found_with_edits(spark):
    items = [(i, prose(100 + i, 20 + i)) for i in range(20)] + [(90, None), (91, "")]
    pick, texts = random.Random(1), []
    for i, text in items[:20]:
        words = text.split()
        for _ in range(i % 3):
            words[pick.randrange(len(words))] = "changed"
        texts.append((i, f"{prose(i, 30)} {' '.join(words).upper()}! {prose(i + 50, 30)}"))
    docs = documents(spark, [*texts, *((100 + (i or 0), t) for i, t in odd_texts())])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert all(r.edits <= r.doc_id % 3 for r in found)
    assert decontaminate.drop_contaminated(docs, benchmark).count() == len(odd_texts())
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_in_every_script_and_spacing(spark):
    items = ["Qui a écrit «\u00a0Les Misérables\u00a0»\u202f?", "日本で一番高い山は何ですか。", "ประเทศไทยมีกี่จังหวัด", "İstanbul hangi ülkede yer alır"]
    around = ["Bonjour\u00a0! {} Victor Hugo.", "次の質問です。{}富士山です。", "คำถามคือ{}ครับ", "Soru: {} acaba"]
    docs = documents(spark, [(i, form.format(item)) for i, (form, item) in enumerate(zip(around, items))])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(i, i, 0) for i in range(len(items))}


def test_raking_meets_the_targets_of_every_dimension(spark):
    rows = [(s, l, float(1 + 5 * (s == "a") + 2 * (l == "x"))) for s in "abc" for l in "xy"]
    cells = spark.createDataFrame(rows, "source string, language string, actual double")
    target = lambda shares: spark.createDataFrame(list(shares.items()), "value string, target double")
    fitted = mixing.rake(cells, {"source": target({"a": 2.0, "b": 1.0, "c": 1.0, "z": 4.0}), "language": target({"x": 0.3, "y": 0.7})})
    total = lambda name: {r[0]: r[1] for r in fitted.groupBy(name).agg(F.sum("fitted")).collect()}
    assert total("source") == pytest.approx({"a": 0.5, "b": 0.25, "c": 0.25}, abs=1e-3)
    assert total("language") == pytest.approx({"x": 0.3, "y": 0.7}, abs=1e-3)


def test_mix_draws_whole_rows_of_odd_documents(spark):
    docs = documents(spark, odd_texts())
    dimensions = {"source": F.col("source"), "row": F.col("lang")}
    tokens = F.length("text")
    mixed = mixing.sample_mix(docs, dimensions, tokens)
    assert mixed.columns == docs.columns and mixed.subtract(docs).count() == 0
    assert mixing.sample_mix(docs.limit(0), dimensions, tokens).count() == 0


def test_a_rare_value_does_not_thin_out_the_mix(spark):
    texts = [(i, prose(i, 50)) for i in range(300)]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 0, "rare").when(F.col("doc_id") < 60, "fr").otherwise("en"))
    tokens = F.when(F.col("lang") == "rare", 1).otherwise(50)
    drawn = {r.lang: r["count"] for r in mixing.sample_mix(docs, {"language": F.col("lang")}, tokens).groupBy("lang").count().collect()}
    weight = {"rare": 1, "fr": 59 * 50, "en": 240 * 50}
    scale = sum(weight.values()) / sum(w**0.8 for w in weight.values())
    assert drawn["rare"] == pytest.approx(weight["rare"] ** 0.8 * scale, abs=1)
    assert drawn["fr"] == pytest.approx(weight["fr"] ** 0.8 * scale / 50, rel=0.15)
    assert drawn["en"] == pytest.approx(weight["en"] ** 0.8 * scale / 50, rel=0.15)


def test_licences_come_from_the_notice_or_the_nearest_folder(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "print"), (3, "a/b/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."),
             (4, "a/y.py", "This work is licensed under the GNU General Public License, version 3."), (5, "z.py", None), (6, None, "no notice"), (7, "a/k/z.py", "")]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: (r.license, r.found_in) for r in rows} == {
        1: ("MIT", "a/LICENSE"), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", "a/b/LICENSE.txt"), 4: ("GPL-3.0", "a/y.py"),
        5: (None, None), 6: (None, None), 7: ("MIT", "a")}


def test_licence_files_with_full_texts_and_spdx_lines_are_named(spark):
    # The holders and changed titles are made up for the test.
    full = dict(licenses.full_texts())
    files = [(name, f"{name}/LICENSE", "Copyright (c) 2021 Ann Example\n\n" + " ".join(text.split())) for name, text in full.items()]
    files += [("AGPL-3.0", "agpl/COPYING", full["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)),
              ("CC-BY-4.0", "by/LICENSE", full["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution")),
              ("MIT", "x.c", "/* SPDX-License-Identifier: MIT */\nint x;"), ("MIT OR Apache-2.0", "x.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0\n")]
    files += [(name, f"{name}/src/main.c", "int main;") for name in full]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "doc_id string, path string, text string")).collect()
    assert len(rows) == len(files) and [(r.path, r.license) for r in rows if r.license != r.doc_id] == []


def test_pipeline_stages_take_odd_rows_and_keep_columns(spark, tmp_path):
    spark.createDataFrame([(1, prose(70, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [*odd_texts(), (50, prose(71, 300)), (51, prose(71, 300)), (52, prose(72, 300) + prose(70, 30))])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert set(kept.columns) == set(docs.columns), name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
        docs = kept if name != "target mix" else docs
    assert {r.doc_id for r in docs.collect()} >= {5, 50} and not {1, 51} & {r.doc_id for r in docs.collect()}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == docs.count()


def edit_distance_to_passage(item, words):
    row = [0] * (len(words) + 1)
    for i, word in enumerate(item, 1):
        last, row[0] = row[:], i
        for j, other in enumerate(words, 1):
            row[j] = min(last[j - 1] + (word != other), last[j] + 1, row[j - 1] + 1)
    return min(row)


def test_short_benchmark_items_equal_an_exhaustive_search(spark):
    pick = random.Random(9)
    items = [" ".join(pick.choice("abcdefgh") for _ in range(n)) for n in (1, 1, 2, 2, 3, 3, 4, 5, 6, 8)]
    texts = [" ".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(0, 12))) for _ in range(150)]
    found = decontaminate.find_contamination(
        documents(spark, list(enumerate(texts))), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), repeats=40
    )
    want = {(i, j, edits) for i, text in enumerate(texts) for j, item in enumerate(items)
            if (edits := edit_distance_to_passage(item.split(), text.split())) <= len(item.split()) // 5}
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == want


def test_no_document_is_repeated_beyond_the_limit(spark):
    docs = documents(spark, [(i, "x") for i in range(20_000)])
    rare = F.when(F.col("doc_id") == 0, "rare").when(F.col("doc_id") % 3 == 0, "fr").otherwise("en")
    dimensions = {"language": rare, "topic": F.when(F.col("doc_id") < 2, "odd").otherwise("plain")}
    cells = {(r.language, r.topic): r.expected for r in mixing.expected_copies(docs, dimensions, F.lit(50), max_lift=3.0).collect()}
    assert max(cells.values()) == pytest.approx(3.0) == pytest.approx(cells["rare", "odd"])
    total = {"fr": 6666, "en": 13333}
    scale = 20_000 / sum(n**0.8 for n in [1, *total.values()])
    for language, n in total.items():
        assert cells[language, "plain"] == pytest.approx(n**0.8 * scale / n, rel=0.01)
