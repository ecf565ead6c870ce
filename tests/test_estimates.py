"""Tests for sketches and fitted models, checked against exact results or synthetic ground truth."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from modulelake.layouts import ALL_LAYOUTS
from modulelake.operators.length_model import fit_verse_lengths
from modulelake.operators.traditions import ClusteringSettings, find_traditions
from modulelake.plain_sql import statement
from modulelake.plans import modules, quality, reports
from tests.samples import timestamp_at_minute
from tests.support import make_database, collect_sorted, run_sql, write_tables

VERSES_SCHEMA = "module STRING, book_number INT, chapter INT, verse INT, text STRING"


@pytest.fixture(scope="module")
def cells(data_dir):
    values_by_column = defaultdict(list)
    for row in run_sql(data_dir, statement("raw_cells")).to_pylist():
        if row["cell"] is not None:
            values_by_column[
                row["mtype"], row["table_name"], row["column_name"]
            ].append(row["cell"])
    return values_by_column


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, cells):
    estimates = quality.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == sum(len(layout.fields) for layout in ALL_LAYOUTS)
    for row in estimates:
        values = cells[row[:3]]
        assert row.filled == len(values)
        assert row.distinct_values == pytest.approx(len(set(values)), rel=0.03, abs=1)


def test_approx_length_quantiles_are_within_tolerance(spark, data_dir, cells):
    for row in quality.approx_length_quantiles(spark, data_dir).collect():
        lengths = np.array([len(value) for value in cells[row[:3]]])
        assert (row.filled, row.longest) == (len(lengths), max(lengths, default=None))
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            if not row.filled:
                assert estimate is None
                continue
            assert estimate in lengths
            assert np.mean(lengths < estimate) <= quantile + 0.005
            assert np.mean(lengths <= estimate) >= quantile - 0.005


def assert_matches_least_squares(fitted_df):
    """Assert that the fit matches a dense least-squares solution and has the model's additive form."""
    pdf = fitted_df.toPandas()
    design = pdf.module.to_numpy()[:, None] == pdf.module.unique()
    matrix = np.column_stack([np.log(pdf.chars), pdf.expected_log, design])
    for verse_indices in pdf.groupby(
        ["book_number", "chapter", "verse"]
    ).indices.values():
        matrix[verse_indices] -= matrix[verse_indices].mean(axis=0)
    targets, design = matrix[:, :2], matrix[:, 2:]
    optimal_sse, projection_sse = (
        (targets - design @ np.linalg.lstsq(design, targets)[0]) ** 2
    ).sum(axis=0)
    assert projection_sse < 1e-9
    assert np.allclose(pdf.expected_log + pdf.residual, np.log(pdf.chars))
    assert (pdf.residual**2).sum() <= optimal_sse * 1.001 + 1e-4


def test_verse_length_model_matches_least_squares(spark, data_dir):
    assert_matches_least_squares(reports.verse_length_model(spark, data_dir))


def test_fit_converges_when_translations_barely_overlap(spark):
    rng = random.Random(6)
    rows = [
        (f"link {i}", 1, 1, verse, "x" * round(10 * 1.4**i * rng.uniform(1, 1.1)))
        for i in range(10)
        for verse in range(3 * i, 3 * i + 6)
    ]
    rows += [
        ("island", 2, 1, 1, "alone"),
        ("odd", 1, 1, None, "x"),
        ("odd", 1, 1, 1, ""),
    ]
    fitted_df = fit_verse_lengths(spark.createDataFrame(rows, VERSES_SCHEMA))
    assert fitted_df.count() == 61
    assert_matches_least_squares(fitted_df)


def test_fit_converges_when_large_groups_share_a_single_verse(spark):
    groups_df = spark.range(4 * 60_000).selectExpr(
        "STRING(id % 4) AS module",
        "INT(id % 4 DIV 2) AS book_number",
        "1 AS chapter",
        "INT(id DIV 4) AS verse",
        "repeat('x', 40 + INT(pmod(hash(id), 2))) AS text",
    )
    shared_verse_df = spark.createDataFrame(
        [("1", 9, 1, 1, "x" * 20), ("2", 9, 1, 1, "x" * 55)], VERSES_SCHEMA
    )
    fitted_df = fit_verse_lengths(groups_df.union(shared_verse_df))
    assert all(
        abs(row.residual) < 0.01 for row in fitted_df.where("book_number = 9").collect()
    )


def test_clustering_recovers_many_traditions_including_rare_ones(spark, tmp_path):
    offsets = {f"T{n}": {2 * n: 1, 2 * n + 1: 1} for n in range(20)} | {
        "rare": {40: -1, 41: 2}
    }
    cluster_sizes = dict.fromkeys(offsets, 10) | {"rare": 5, "usual": 45}
    true_labels = {
        f"{name}-{n}": name for name, size in cluster_sizes.items() for n in range(size)
    }
    data_dir = write_tables(
        tmp_path,
        modules_status=[
            (module, module, "bible", True, None, False, None) for module in true_labels
        ],
        module_columns=[
            (module, layout.table, name, 1, "")
            for module in true_labels
            for layout in ALL_LAYOUTS
            if layout.required
            for name in layout.columns
        ],
        verse_rows=[
            (
                module,
                "1",
                str(chapter),
                str(20 + offsets.get(name, {}).get(chapter, 0)),
                "",
            )
            for module, name in true_labels.items()
            for chapter in range(42)
        ],
    )
    members = reports.numbering_tradition_clusters(spark, data_dir).collect()
    cluster_labels = {row.tradition: true_labels[row.module] for row in members}
    assert len(cluster_labels) == 22 and all(
        cluster_labels[row.tradition] == true_labels[row.module] for row in members
    )
    actual_offsets = defaultdict(dict)
    for row in reports.numbering_tradition_mappings(spark, data_dir).collect():
        actual_offsets[cluster_labels[row.tradition]][row.chapter] = (
            row.last_verse - row.usual_last_verse
        )
    assert actual_offsets == offsets


def test_clustering_recovers_traditions_despite_missing_books_and_verses(spark):
    rng = random.Random(7)
    chapter_keys = [(book, chapter) for book in range(8) for chapter in range(6)]
    longer_offsets = {key: 1 for key in chapter_keys if key[1] < 2}
    true_offsets = {
        "usual": {},
        "longer": longer_offsets,
        "longer still": longer_offsets
        | {key: 2 for key in chapter_keys if key[1] == 2},
        "shorter": {key: -1 for key in chapter_keys if key[1] > 3},
    }
    rows, true_labels = [("odd", 1, None, 1, "")], {}
    for i in range(240):
        name = f"m{i}"
        true_labels[name] = rng.choices(list(true_offsets), [6, 2, 1, 2])[0]
        books = rng.sample(range(8), rng.randint(3, 8))
        for key in (key for key in chapter_keys if key[0] in books):
            missing_verses = rng.randint(1, 3) if rng.random() < 0.01 else 0
            rows.append(
                (
                    name,
                    *key,
                    20 + true_offsets[true_labels[name]].get(key, 0) - missing_verses,
                    "",
                )
            )

    clusters = find_traditions(
        spark.createDataFrame(rows, VERSES_SCHEMA),
        ClusteringSettings(proposals_per_pass=2),
    )
    members = clusters.members().collect()
    top_pairs = Counter(
        (row.tradition, true_labels[row.module]) for row in members
    ).most_common(4)
    cluster_labels = dict(pair for pair, _ in top_pairs)
    assert len(members) == 240 and {row.tradition for row in members} == set(
        cluster_labels
    )
    assert cluster_labels[0] == "usual" and set(cluster_labels.values()) == set(
        true_offsets
    )
    assert sum(count for _, count in top_pairs) >= 0.98 * 240
    actual_offsets = {name: {} for name in true_offsets}
    for row in clusters.mappings().collect():
        offset = row.last_verse - row.usual_last_verse
        actual_offsets[cluster_labels[row.tradition]][
            row.book_number, row.chapter
        ] = offset
    assert actual_offsets == true_offsets


def test_clustering_detects_tradition_under_one_percent_of_translations(spark):
    verses_df = spark.range(5000 * 20).selectExpr(
        "STRING(id DIV 20) AS module",
        "1 AS book_number",
        "INT(id % 20) AS chapter",
        "IF(id DIV 20 < 40, 21, 20) AS verse",
        "'' AS text",
    )
    clusters = find_traditions(verses_df)
    members = clusters.members().where("tradition > 0").collect()
    assert {(int(row.module), row.tradition) for row in members} == {
        (n, 1) for n in range(40)
    }
    mappings = [
        (row.chapter, row.last_verse, row.agreeing)
        for row in clusters.mappings().collect()
    ]
    assert sorted(mappings) == [(chapter, 21, 40) for chapter in range(20)]


def test_correlated_noise_does_not_hide_or_split_traditions(spark):
    traditions = {
        "short": (range(100), range(2)),
        "long": (range(100, 200), range(2, 12)),
    }
    traditions["rare"] = range(200, 208), range(12, 22)
    deviations = {
        (n, ch)
        for module_ids, chapters in traditions.values()
        for n in module_ids
        for ch in chapters
    }
    # Add numbering errors, each shared by one tradition member and two unrelated translations.
    for chapter, member in enumerate([0, 0, 0, 100, 100, 100, 101], 22):
        deviations |= {(n, chapter) for n in (member, 500 + chapter, 600 + chapter)}
    rows = [
        (str(n), 1, ch, 20 + ((n, ch) in deviations), "")
        for n in range(1000)
        for ch in range(29)
    ]
    clusters = defaultdict(set)
    for row in (
        find_traditions(spark.createDataFrame(rows, VERSES_SCHEMA)).members().collect()
    ):
        clusters[row.tradition].add(int(row.module))
    assert clusters.pop(0) == set(range(208, 1000))
    assert sorted(clusters.values(), key=min) == [
        set(module_ids) for module_ids, _ in traditions.values()
    ]


def test_matching_translations_form_one_tradition(spark):
    rows = [(name, 1, 1, 9, "") for name in "ABC"] + [("D", 1, 1, 8, "")]
    members_df = find_traditions(spark.createDataFrame(rows, VERSES_SCHEMA)).members()
    assert collect_sorted(members_df, "tradition", "exceptions") == [
        (0, 0),
        (0, 0),
        (0, 0),
        (0, 1),
    ]


def test_column_mapping_matches_renamed_columns_by_values_only(spark, tmp_path):
    rng = random.Random(8)

    def random_word():
        return "".join(rng.choices("aeioubdklmnst", k=rng.randint(3, 8)))

    generators = {
        "book_number": lambda n: 10 * n + 10,
        "book_color": lambda n: f"#{rng.randrange(1 << 24):06x}",
        "short_name": lambda n: random_word()[:3].title(),
        "long_name": lambda n: f"{random_word()} {random_word()}".title(),
    }
    extras = {"stamp": lambda n: f"2024-01-{n + 10}", "note": lambda n: random_word()}

    def make_module(columns: dict):
        rows = [
            [generate(n) for generate in columns.values()]
            for n in range(rng.randint(3, 9))
        ]
        return make_database({"books": (", ".join(columns), rows)})

    files = {
        f"sound{n}": make_module(generators | (extras if n % 4 == 0 else {}))
        for n in range(30)
    }
    # The model must learn `stamp` and `note` even though many other extra columns are more frequent.
    fillers = {f"filler{n}": lambda n: 0 for n in range(40)}
    files |= {f"wide{n}": make_module(generators | fillers) for n in range(10)}
    expected = {("blank", name): None for name in generators}
    files["blank"] = make_database({"books": ("c0", [(None,)])})
    for i in range(20):
        renamed, also_renamed, dropped, unchanged = rng.sample(list(generators), 4)
        anonymized = rng.sample([renamed, also_renamed, *extras], 4)
        columns = {
            f"c{n}": (generators | extras)[name] for n, name in enumerate(anonymized)
        }
        files[f"held{i}"] = make_module(columns | {unchanged: generators[unchanged]})
        for name in (renamed, also_renamed, dropped):
            expected[f"held{i}", name] = (
                f"c{anonymized.index(name)}" if name in anonymized else None
            )

    rows = [
        (f"{name}.SQLite3", timestamp_at_minute(0), content)
        for name, content in files.items()
    ]
    suggestions_df = modules.suggest_column_mapping(
        spark, write_tables(tmp_path, module_files=rows)
    )
    actual = {
        (row.module, row.missing_column): row.suggested_column
        for row in suggestions_df.collect()
    }
    assert actual.keys() == expected.keys()
    assert sum(actual[key] == name for key, name in expected.items()) >= 0.95 * len(
        expected
    )
