"""Tests for CSV I/O, the table store and keyed tables."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartcoder.models.networks import CNN, GRU
from chartcoder.operators import cohort
from chartcoder.operators.dictionaries import Dictionary
from chartcoder.plans import refresh
from chartcoder.queries import deliveries_sql
from chartcoder.queries.cohort import sql_over_code_tables
from chartcoder.queries.inputs import Inputs
from chartcoder.sources import artifacts
from chartcoder.sources.csv_files import write_uploads, read_csv, write_csv
from chartcoder.sources.keyed_table import KeyedTable
from chartcoder.sources.store import MissingTableError
from tests.compare import assert_matches_sql, assert_rows_equal, run_duckdb


def make_random_records(n_rows):
    """Generate synthetic three-field records full of characters that are edge cases for a CSV parser."""
    rng = random.Random(5)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "a",
        "#",
        "é",
        "🙂",
        "null",
    ]
    fragments += ["\0", "\x1a", "\u2028", "\ufeff", "\uffff"]
    return [
        tuple("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3))
        for _ in range(n_rows)
    ]


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises on evaluation, simulating an interrupted job."""
    return df.filter(
        F.raise_error(F.concat(F.lit("stopped at "), F.col(df.columns[0]))).isNull()
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [*make_random_records(3000), (None, "", None), (None, None, None)]
    write_csv(
        spark.createDataFrame(rows, "a string, b string, c string"),
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), ["a", "b", "c"], keep_empty=True), rows
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_parses_stdlib_writer_output(spark, tmp_path, quoting, line_end):
    rows = make_random_records(3000)
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [("A", "b", "C"), *rows]
    )
    (tmp_path / "in.csv").write_bytes(buffer.getvalue().encode())
    expected = [[field or None for field in row] for row in rows]
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "in.csv"), ["a", "b", "c"]), expected
    )


@pytest.mark.parametrize(
    ("block_bytes", "batch_lines"),
    [(700, 10_000), (3000, 7), (10**8, 50), (10**8, 10_000)],
)
def test_read_csv_is_independent_of_partition_and_batch_size(
    spark, tmp_path, settings_for_test, block_bytes, batch_lines
):
    settings_for_test("spark.sql.files.maxPartitionBytes", block_bytes)
    settings_for_test("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)
    rows = [
        *make_random_records(600),
        ("long", '"x",\n' * 600, None),
        ("no quotes", "y,\n" * 1500, ""),
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_NOTNULL).writerows(rows)
    # Synthetic malformed records (misplaced quotes, missing fields), mapped to their expected parsed values.
    malformed = {
        '1,2,5" wound': ("1", "2", '5" wound'),
        '"a"b"c, "d,e"': ('ab"c', ' "d', 'e"'),
        " ": (" ", None, None),
    }
    content = "\r\n".join(
        [
            '\ufeff"A",b,C',
            *malformed,
            buffer.getvalue(),
            *["plain,,row"] * 400,
            *malformed,
            "1,2,3,4",
        ]
    ).encode()
    (tmp_path / "export").write_bytes(content)
    (tmp_path / "export.gz").write_bytes(gzip.compress(content))
    (tmp_path / "header.csv").write_text("\na,b,c")
    expected = [
        *rows,
        *malformed.values(),
        *malformed.values(),
        *[("plain", None, "row")] * 400,
        ("1", "2", "3"),
    ]
    assert_rows_equal(
        read_csv(spark, str(tmp_path), ["a", "b", "c"], keep_empty=True), expected * 2
    )


@pytest.mark.parametrize("block_bytes", [500, 10**8])
@pytest.mark.parametrize(
    ("max_record_bytes", "problem"),
    [(1000, "longer than 1000 bytes"), (10**6, "ends inside")],
)
def test_read_csv_raises_on_unterminated_quote(
    spark, tmp_path, settings_for_test, block_bytes, max_record_bytes, problem
):
    settings_for_test("spark.sql.files.maxPartitionBytes", block_bytes)
    (tmp_path / "in.csv").write_text('a,b\n1,"open\n' + "2,fine\n" * 500)
    with pytest.raises(ValueError, match=f"in.csv .*{problem}"):
        read_csv(spark, str(tmp_path), ["a"], max_record_bytes=max_record_bytes)


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "in.csv").write_text("CGID,TEXT,ROW_ID\n9,stable,007\n")
    assert_rows_equal(
        read_csv(spark, str(tmp_path), ["row_id", "text"]), [("007", "stable")]
    )
    with pytest.raises(ValueError, match="lacks the column.*hadm_id"):
        read_csv(spark, str(tmp_path), ["row_id", "hadm_id"])


def test_read_csv_raises_if_any_file_has_invalid_header(spark, tmp_path):
    for file_index in range(9):
        (tmp_path / f"{file_index}.csv").write_text(
            "row_id\n1\n" if file_index == 4 else "row_id,text\n1,stable\n"
        )
    with pytest.raises(
        Exception, match="(?s)4.csv.*header|header.*4.csv|lacks the column"
    ):
        read_csv(spark, str(tmp_path), ["row_id", "text"]).collect()


def test_sql_over_code_tables_accepts_custom_query_and_view_names(spark, awkward_dir):
    query = "SELECT code FROM dx WHERE hadm_id = 500 UNION ALL SELECT code FROM px WHERE hadm_id = 300"
    assert_rows_equal(
        sql_over_code_tables(spark, awkward_dir, query, "dx", "px"),
        [("E879.",), ("96.6",)],
    )


def test_write_splits_overwrites_all_partitions_including_empty_splits(
    spark, store, settings_for_test
):
    settings_for_test("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store.write_splits(
        "splits",
        spark.createDataFrame([(1, "train"), (2, "valid")], "id int, split string"),
    )
    store.write_splits(
        "splits",
        spark.createDataFrame([(3, "train"), (4, "test")], "id int, split string"),
    )
    assert_rows_equal(store.read_split("splits", "valid"), [])
    assert_rows_equal(store.read_splits("splits"), [(3, "train"), (4, "test")])
    assert all(
        "split=test" in path for path in store.read_split("splits", "test").inputFiles()
    )
    with pytest.raises(ValueError, match="unknown split 'dev'"):
        store.read_split("splits", "dev")


def test_store_treats_table_as_missing_after_interrupted_write(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped at"):
        store.write("numbers", make_failing_df(spark.range(3)))
    with pytest.raises(MissingTableError, match="numbers"):
        store.read("numbers")
    assert store.write("numbers", spark.range(2)).count() == 2


def test_store_refuses_to_overwrite_unmanaged_directory(spark, store):
    unmanaged_file = Path(store.path("labels/mine.txt"))
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    for write in (store.write, store.write_splits):
        with pytest.raises(FileExistsError, match="will not be replaced"):
            write("labels", spark.range(1).withColumn("split", F.lit("train")))
    assert unmanaged_file.read_text() == "keep"


def test_keyed_table_matches_reference_dict_across_merges_and_compactions(spark, store):
    table, expected, rng = (
        KeyedTable(store, ["key"], max_folders=3),
        {},
        random.Random(2),
    )
    with pytest.raises(MissingTableError):
        table.read()
    for step in range(9):
        keys = rng.sample(range(8), 4)
        changes = [(key, rng.choice([step, None]), rng.random() < 0.3) for key in keys]
        table.merge(
            spark.createDataFrame(changes, "key int, value int, is_deleted boolean")
        )
        expected |= {key: (value, is_deleted) for key, value, is_deleted in changes}
        assert_rows_equal(
            table.read(),
            [
                (key, value)
                for key, (value, is_deleted) in expected.items()
                if not is_deleted
            ],
        )
        assert len(table.live_folders()) <= 3


def test_small_merges_keep_snapshot_and_lookups_push_down_bucket_filter(
    spark, store, capsys
):
    table = KeyedTable(store, ["id"], lookup_keys=["id"], max_folders=3)
    table.replace(spark.range(200_000).withColumn("value", F.lit(-1)))
    [snapshot] = table.live_folders()
    for step in range(6):
        changes = [(step, step, False), (100 + step, step, True)]
        table.merge(
            spark.createDataFrame(changes, "id long, value int, is_deleted boolean")
        )
    assert table.live_folders()[0] == snapshot and len(table.live_folders()) <= 3
    assert table.read().count() == 200_000 - 6
    matched_df = table.read_matching(
        spark.createDataFrame([(0,), (5,), (5,), (7,), (100,)], "id long")
    )
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("PushedFilters: [In(_bucket") == plan.count("ReadSchema") > 0
    assert_rows_equal(matched_df, [(0, 0), (5, 5), (7, -1)])


def test_keyed_table_merge_is_atomic_and_idempotent_per_version(spark, store):
    table = KeyedTable(store, ["id"])
    ids_df = spark.range(2)
    table.replace(ids_df.withColumn("value", F.lit("old")))
    with pytest.raises(Exception, match="stopped at"):
        table.merge(
            make_failing_df(ids_df.withColumn("value", F.lit("lost"))), version=1
        )
    assert_rows_equal(table.read(), [(0, "old"), (1, "old")])
    table.merge(ids_df.filter("id = 1").withColumn("value", F.lit("new")), version=1)
    table.merge(ids_df.withColumn("value", F.lit("repeated")), version=1)
    assert_rows_equal(table.read(), [(0, "old"), (1, "new")])


def test_upsert_handles_replayed_and_out_of_order_note_files(spark, store, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    refresh.initialize_input_table(store, "notes", inputs.notes)
    for index, file_filter in enumerate(["file_id >= 10", "file_id < 10", "true"]):
        write_uploads(
            inputs.table("csv_uploads").filter(file_filter),
            store.path(f"delivery-{index}"),
        )
        refresh.upsert_records(store, store.path(f"delivery-{index}"), "notes")
        if index:
            assert_matches_sql(
                refresh.get_input_table(store, "notes").read(),
                deliveries_sql.MERGED_NOTES,
                awkward_dir,
            )


def test_quarantined_records_persist_across_deliveries(spark, store, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    for index, file_filter in enumerate(
        ["file_id = 1", "file_id < 10", "file_id = 10"]
    ):
        write_uploads(
            inputs.table("csv_uploads").filter(file_filter),
            store.path(f"delivery-{index}"),
        )
        refresh.ingest_delivery(store, store.path(f"delivery-{index}"), "notes")
    reason_counts_df = (
        refresh.get_quarantine_table(store, "notes")
        .read()
        .groupBy("file_id", "reason")
        .count()
    )
    expected = {
        "missing row_id": 2,
        "malformed row_id": 3,
        "malformed subject_id": 1,
        "malformed hadm_id": 2,
    }
    assert_rows_equal(
        reason_counts_df, [(1, *reason_count) for reason_count in expected.items()]
    )


def run_incremental_refreshes(store, inputs, *file_filters):
    """Run one refresh per SQL filter on the uploads and return the per-refresh change counts and final examples."""
    table = refresh.get_examples_table(store)
    table.replace(inputs.examples)
    for kind in ("notes", "diagnoses", "procedures"):
        refresh.initialize_input_table(store, kind, getattr(inputs, kind))
    change_counts = []
    for index, file_filter in enumerate(file_filters):
        write_uploads(
            inputs.table("csv_uploads").filter(file_filter),
            store.path(f"delivery-{index}"),
        )
        change_counts.append(
            refresh.refresh_examples(store, store.path(f"delivery-{index}")).count()
        )
    return change_counts, sorted(table.read().collect())


def test_refresh_is_idempotent(spark, store, awkward_dir):
    change_counts, examples = run_incremental_refreshes(
        store, Inputs(spark, awkward_dir), "true", "true"
    )
    assert change_counts == [6, 0]
    notes_df, *code_dfs = (
        refresh.get_input_table(store, kind).read()
        for kind in ("notes", "diagnoses", "procedures")
    )
    assert_rows_equal(
        cohort.build_labelled_examples(notes_df, cohort.normalize_codes(*code_dfs)),
        examples,
    )


@pytest.mark.parametrize("direction", [1, -1], ids=["in_turn", "in_reverse"])
def test_incremental_refreshes_match_full_rebuild(spark, store, sample_dir, direction):
    inputs = Inputs(spark, sample_dir)
    [median_id] = inputs.table("csv_uploads").agg(F.median("file_id")).first()
    change_counts, examples = run_incremental_refreshes(
        store,
        inputs,
        *[f"file_id <= {median_id}", f"file_id > {median_id}"][::direction],
    )
    columns = "hadm_id, subject_id, n_tokens, codes"
    rebuild_sql = f"SELECT {columns} FROM ({deliveries_sql.REFRESHED_EXAMPLES}) WHERE status <> 'removed' ORDER BY hadm_id"
    actual = [
        (row.hadm_id, row.subject_id, len(row.tokens), row.codes) for row in examples
    ]
    assert min(change_counts) > 0 and actual == [
        tuple(row.values()) for row in run_duckdb(rebuild_sql, sample_dir).to_pylist()
    ]


def test_dictionaries_are_validated_on_load(spark, store, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    with pytest.raises(MissingTableError, match="vocabulary"):
        artifacts.load_dictionaries(store)
    labels_with_duplicate_ids = Dictionary.of_codes(
        inputs.labels.table.withColumn("label_id", F.col("label_id") % 5)
    )
    artifacts.save_dictionaries(store, inputs.vocabulary, labels_with_duplicate_ids)
    with pytest.raises(ValueError, match="one to one"):
        artifacts.load_dictionaries(store)


def test_overwriting_model_leaves_other_models_unchanged(spark, store, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    weights_df = inputs.table("saved_weights")
    for model in (CNN, GRU):
        artifacts.save_model(store, model, weights_df, inputs.log, inputs.predictions)
    cnn_paths_before = set(Path(artifacts.get_model_store(store, CNN).root).rglob("*"))
    truncated_weights_df = weights_df.withColumn("weights", F.slice("weights", 1, 3))
    artifacts.save_model(
        store, GRU, truncated_weights_df, inputs.log, inputs.predictions.limit(0)
    )

    assert (
        set(Path(artifacts.get_model_store(store, CNN).root).rglob("*"))
        == cnn_paths_before
    )
    assert_rows_equal(
        artifacts.load_model_table(store, [CNN, GRU], artifacts.PREDICTIONS).select(
            "model"
        ),
        [(CNN,)] * 2,
    )
    with pytest.raises(ValueError, match="GRU.* does not match its shape"):
        artifacts.load_weights(store, [CNN, GRU])
    with pytest.raises(MissingTableError, match="LSTM"):
        artifacts.load_weights(store, ["LSTM"])
    with pytest.raises(ValueError, match="cannot be used"):
        artifacts.get_model_store(store, "../elsewhere")
