"""Processing cost scales with input or batch size, not with join fan-out or total state size."""

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortmill.models.keywords import keyword_recommendations
from cohortmill.operators.pooled import POOLING_THRESHOLD, build_owned_items
from cohortmill.plans.keywords import phrase_popularity
from cohortmill.reports import discover_reports
from cohortmill.schemas import SCHEMAS
from cohortmill.streaming.snapshots import stream_token_snapshot
from tests.support.awkward import generate_skewed_tables
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.tables import append_rows, create_arrow_table, write_tables
from tests.test_models import PHRASES_OLDEST_FIRST_SQL

N = 20_000
PAIRS, CLIENTS = N * N + 1, N + 1
# One product has N clients and N phrases. Client -1 tracks the same ASIN with phrase -5.
HOT_PRODUCT_EXPECTED_ROWS = {
    "keyword_gap": [(client, "A", 1, -5, 1) for client in range(N)]
    + [(-1, "A", phrase + 1, phrase, N) for phrase in range(5)],
    "keyword_recommendations": [(client, N - 1, [-5]) for client in range(N)],
    "avg_keyword_backfill": [(CLIENTS, PAIRS, PAIRS / CLIENTS)],
    "stream_avg_keyword": [(CLIENTS, PAIRS, PAIRS / CLIENTS)],
}


@pytest.fixture(scope="module")
def hot_results(spark, tmp_path_factory):
    source = write_tables(
        tmp_path_factory.mktemp("hot"),
        tracked_product=[(1, client, "A") for client in range(N)] + [(2, -1, "A")],
        tracked_keyword=[(1, phrase, "2024-01-01") for phrase in range(N)] + [(2, -5)],
    )

    def collect_report(name):
        return discover_reports()[name](spark, source).drop("date").collect()

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(collect_report, name)
            for name in HOT_PRODUCT_EXPECTED_ROWS
        }


@pytest.mark.parametrize("name", HOT_PRODUCT_EXPECTED_ROWS)
def test_report_handles_hot_product(hot_results, name):
    assert_same_rows(hot_results[name].result(), HOT_PRODUCT_EXPECTED_ROWS[name])


def test_latest_phrase_is_held_out_per_pooled_client(spark, tmp_path):
    source = write_tables(tmp_path, **generate_skewed_tables(seed=1))
    phrases_by_client = defaultdict(list)
    for client, phrase in fetch_sql_rows(source, PHRASES_OLDEST_FIRST_SQL):
        phrases_by_client[client].append(phrase)
    held_out = {
        client: phrases.pop()
        for client, phrases in phrases_by_client.items()
        if len(phrases) >= 5
    }
    training_phrases = set().union(*phrases_by_client.values())

    rows = keyword_recommendations(spark, source).collect()

    assert_same_rows([row[:2] for row in rows], held_out.items())
    for client, _, recommended in rows:
        candidates = training_phrases - set(phrases_by_client[client])
        assert (
            len(recommended)
            == len(set(recommended) & candidates)
            == min(10, len(candidates))
        )


def test_pooling_preserves_niche_recommendations_for_hot_product_clients(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    clients = range(6 * POOLING_THRESHOLD)
    hot_product_id = -1
    niche_keywords = [
        (client, phrase, "2024-02-01" if client else "2023-01-01")
        for client in clients
        for phrase in rng.sample(range(client % 3, 900, 3), 280)
    ]
    # Client 0's held-out phrase belongs to the hot product. Client -2 tracks only that product.
    source = write_tables(
        tmp_path,
        tracked_product=[(client, client) for client in clients]
        + [(hot_product_id, client) for client in [-2, *range(POOLING_THRESHOLD)]],
        tracked_keyword=niche_keywords
        + [
            (hot_product_id, 1_000 + n, "2024-01-01")
            for n in range(POOLING_THRESHOLD + 1)
        ],
    )
    pooled_rows = keyword_recommendations(spark, source).collect()
    monkeypatch.setattr("cohortmill.models.keywords.crowded_sets", lambda *args: None)
    assert sorted(pooled_rows) == sorted(
        keyword_recommendations(spark, source).collect()
    )
    assert len(pooled_rows) == len(clients) + 1
    for client, _, recommended in pooled_rows:
        assert client not in range(POOLING_THRESHOLD) or {
            phrase % 3 for phrase in recommended
        } == {client % 3}


@pytest.mark.parametrize("many", [2, POOLING_THRESHOLD + 1])
def test_popularity_is_computed_per_text_when_phrase_ids_are_shared(
    sliced_spark, tmp_path, many
):
    ids_by_text = {
        "mug": [1, 2, 2],
        " CUP": [1, 2, None],
        "lid": [1],
        "jar": [1, 3],
        "pot": [4],
        "": [1],
    }
    phrases = [
        (phrase_id, text) for text in ids_by_text for phrase_id in ids_by_text[text]
    ] + [(1, None), (None, "pan")]
    keywords = [(1, 1), (1, 1), (1, 2), (2, 2), (3, 3), (9, 4), (None, 1), (1, None)]
    products = [(1, -1), (1, -1), (2, -1), (2, -2), (3, None), (None, -3)]
    # Product 0 has ``many`` clients and the same number of phrases.
    source = write_tables(
        tmp_path,
        search_phrase=phrases + [(10 + n, f"tea {n}") for n in range(many)],
        tracked_keyword=keywords + [(0, 10 + n) for n in range(many)],
        tracked_product=products + [(0, n) for n in range(many)],
    )
    expected = [(f"tea {n}", 1, 1, many, 1) for n in range(many)]
    expected += [
        (text, 2, 2, 2, 1 if many == 2 else many + 1) for text in ("mug", "cup")
    ]
    expected += [("lid", 1, 1, 1, many + 3), ("jar", 2, 2, 1, many + 3)]
    assert_same_rows(phrase_popularity(sliced_spark, source), expected)


def test_all_hot_keys_are_pooled_when_other_keys_have_more_owners(spark):
    def create_pairs_df(key_count, rows_per_key, column):
        return (
            spark.range(key_count * rows_per_key)
            .select(col("id") % key_count, "id")
            .toDF("set", column)
        )

    unmatched_owners_df = create_pairs_df(64, 4_001, "owner").withColumn(
        "set", -1 - col("set")
    )
    items_df = create_pairs_df(200, 4_000, "item").withColumn("uses", lit(1))
    counts_df = build_owned_items(
        create_pairs_df(200, 4_000, "owner").union(unmatched_owners_df), items_df
    ).item_counts("items")
    assert counts_df.agg(F.sum("items")).first()[0] == 200 * 4_000**2


def test_small_batch_io_does_not_scale_with_state_size(spark, tmp_path):
    # Disable vectored reads because Hadoop's I/O counters do not include them.
    spark = spark.newSession()
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")

    def get_total_io_bytes():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() + stats.getBytesWritten() for stats in fs_stats)

    def measure_second_batch_io(token_count):
        source = tmp_path / f"source-{token_count}"
        target = str(tmp_path / f"target-{token_count}")
        extract = create_arrow_table(
            SCHEMAS["auth_token"], [(0, 0, "", "NA", True)]
        ).take([0] * token_count)
        ids = pa.array(range(token_count))
        extract = extract.set_column(0, "token_id", ids).set_column(1, "client_id", ids)
        append_rows(source, "auth_token", extract)
        for updated_ids in (range(10), range(10, 20)):
            timestamps = "2024-03-02", "2024-03-02"
            changes = [
                (n, "update", n, n, "", "EU", True, *timestamps) for n in updated_ids
            ]
            append_rows(source, "token_change", changes)
            bytes_before = get_total_io_bytes()
            result_df = stream_token_snapshot(spark, source, target)
        assert (
            result_df.where("snapshot = 'active'").first().na_tokens == token_count - 20
        )
        return get_total_io_bytes() - bytes_before

    assert measure_second_batch_io(200_000) < 1.5 * measure_second_batch_io(20_000)
