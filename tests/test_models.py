"""Test approximate aggregations and ML detectors against exact results or held-out data. All inputs are synthetic."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    at,
    append_input_file,
    make_df,
    host_alert,
    request,
    statement,
    values,
)
from watchfloor.models import client_clusters, scenarios
from watchfloor.operators import column_exposure, sketches
from watchfloor.operators.requests import timestamped_requests
from watchfloor.plans.audit import jobs as audit
from watchfloor.plans.web import jobs as web
from watchfloor.sources.tables import read_table

THREE_DAYS_SECONDS = 3 * 86400


def high_cardinality_requests(spark):
    """Generate three days of requests with far more IPs than a sketch can hold, a few near the 1% threshold."""
    return spark.range(300_000).selectExpr(
        "timestamp_seconds(id * 0.864) AS event_time",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1000 < 16 THEN '' WHEN id % 1000 < 23 THEN 'light'
            ELSE string(id % 90001) END AS ip""",
    )


def test_visitor_estimates_are_within_tolerance_at_every_grain(spark, awkward_dir):
    small_df = timestamped_requests(read_table(spark, awkward_dir, "web_requests"))
    large_df = high_cardinality_requests(spark)
    cases = [
        (small_df, web.estimate_unique_visitors(spark, awkward_dir)),
        (
            large_df,
            sketches.roll_up_visitors(sketches.hourly_visitor_sketches(large_df)),
        ),
    ]
    for requests_df, estimates_df in cases:
        rows, ips_by_period = values(requests_df, "event_time", "ip"), defaultdict(list)
        for time, ip in rows:
            for grain, instant, seconds in (
                ("hour", time, 3600),
                ("day", time, 86400),
                ("all", rows[0][0], 86400),
            ):
                ips_by_period[grain, instant.timestamp() // seconds * seconds].append(
                    ip
                )

        estimates = {
            (grain, start.timestamp()): counts
            for grain, start, *counts in values(estimates_df)
        }
        assert estimates == {
            period: [len(ips), pytest.approx(len(set(ips)), rel=0.05, abs=2)]
            for period, ips in ips_by_period.items()
        }


def test_heavy_hitters_are_within_error_bounds(spark, awkward_dir):
    small_df = timestamped_requests(read_table(spark, awkward_dir, "web_requests"))
    large_df = high_cardinality_requests(spark)
    cases = [
        (small_df, "path", web.find_approx_heavy_hitters(spark, awkward_dir)),
        (large_df, "ip", sketches.heavy_hitters(large_df, ["ip"])),
        (large_df, "ip", sketches.heavy_hitters(large_df.orderBy("ip"), ["ip"])),
    ]
    for requests_df, dimension, result_df in cases:
        rows = [
            (time.timestamp() // 86400, item)
            for time, item in values(requests_df, "event_time", dimension)
        ]
        exact_counts, daily_totals = Counter(rows), Counter(day for day, _ in rows)
        dimension_df = result_df.where(F.col("dimension") == dimension).withColumn(
            "event_date", F.unix_date("event_date")
        )
        estimates = {
            (day, item): (total, estimate)
            for day, _, item, total, estimate in values(dimension_df)
        }

        assert {
            key
            for key, count in exact_counts.items()
            if count > 0.01 * daily_totals[key[0]]
        } <= estimates.keys()
        for key, (total, estimate) in estimates.items():
            assert total == daily_totals[key[0]]
            assert (
                exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])
            )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng = Random(8)
    durations = {
        user: [int(rng.lognormvariate(5, 2)) for _ in range(n)]
        for user, n in (("a", 9000), ("b", 3))
    }
    rows = [
        statement("", user_db=user, duration_ms=n, rows_returned=None)
        for user in "ab"
        for n in durations[user]
    ]
    append_input_file(
        tmp_path, "sql_audit", [*rows, statement("", user_db=None, duration_ms=None)]
    )

    *known_user_rows, unknown_user_row = values(
        audit.approx_sql_percentiles(spark, str(tmp_path))
    )

    assert unknown_user_row == ("unknown", "rows_returned", 1, 1, 1, 1)
    assert [row[:3] for row in known_user_rows] == [
        ("a", "duration_ms", 9000),
        ("b", "duration_ms", 3),
    ]
    for user, _, count, *estimates in known_user_rows:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in sorted(durations[user])[min_rank - 1 : max_rank]


def test_classifier_meets_minimum_recall_per_scenario_on_holdout(spark, sample_dir):
    predictions_df = audit.sql_scenario_classifier(spark, sample_dir)
    holdout_df = read_table(spark, sample_dir, "sql_audit").where(
        F.col("received_at") >= audit.TRAINING_END
    )

    recalls = values(scenarios.recall_per_label(predictions_df), "recall")
    assert len(recalls) == 6
    assert min(recalls) >= 0.8
    assert values(predictions_df, "msg_partition", "msg_offset") == values(
        holdout_df.select("msg_partition", "msg_offset").distinct()
    )


def test_predictions_ignore_holdout_labels_and_handle_null_features(spark, tmp_path):
    queries = {
        "normal": "SELECT nom FROM clients WHERE id = 1",
        "recon": "SELECT rolname FROM pg_roles",
    }
    rows = [statement(query, scenario=label) for label, query in queries.items()] * 30
    rows += [
        statement(queries["recon"], THREE_DAYS_SECONDS, scenario=label)
        for label in ("normal", "recon", "new")
    ]
    rows += [
        statement(
            None,
            THREE_DAYS_SECONDS,
            user_db=None,
            rows_returned=-5,
            duration_ms=None,
            ts=None,
        )
    ] * 2
    append_input_file(tmp_path, "sql_audit", rows)

    predictions_df = audit.sql_scenario_classifier(spark, str(tmp_path))

    null_row, *labelled_rows = values(
        predictions_df, "scenario", "predicted", "confidence"
    )
    assert len(labelled_rows) == 3
    assert {row[1:] for row in labelled_rows} == {("recon", labelled_rows[0][2])}
    assert null_row[1] in queries
    assert 0.5 <= null_row[2] <= labelled_rows[0][2] <= 1


def test_classifier_learns_all_labels_beyond_per_regression_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scenarios, "LABELS_PER_REGRESSION", 2)
    rows = [
        statement(f"VACUUM {label}", seconds, scenario=label)
        for label in "abc"
        for seconds in [0] * 30 + [THREE_DAYS_SECONDS]
    ]
    append_input_file(tmp_path, "sql_audit", rows)

    predictions_df = audit.sql_scenario_classifier(spark, str(tmp_path))

    assert values(predictions_df, "scenario", "predicted") == [
        (label, label) for label in "abc"
    ]


def test_single_training_label_is_always_predicted(spark, tmp_path):
    append_input_file(
        tmp_path,
        "sql_audit",
        [
            statement("COMMIT", scenario="normal"),
            statement("DROP TABLE t", THREE_DAYS_SECONDS),
        ],
    )
    assert values(
        audit.sql_scenario_classifier(spark, str(tmp_path)), "predicted", "confidence"
    ) == [("normal", 1.0)]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_clusters_converge_and_do_not_depend_on_partitioning(spark, request, data):
    clustered_df = web.cluster_web_clients(spark, request.getfixturevalue(data))
    clustered_pdf = clustered_df.toPandas()
    points = clustered_pdf[list(client_clusters.FEATURES)].to_numpy()
    centroids = np.array(
        [
            points[clustered_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(clustered_pdf)), clustered_pdf.cluster
    ]

    assert clustered_pdf.distance.to_numpy() == pytest.approx(
        np.sqrt(assigned_sq_distances), abs=1e-9
    )
    assert sq_distances.min(axis=1).sum() >= 0.98 * assigned_sq_distances.sum()
    reclustered_df = client_clusters.cluster_clients(
        clustered_df.drop("cluster", "distance").repartition(7)
    )
    assert values(reclustered_df, "ip", "cluster") == values(
        clustered_df, "ip", "cluster"
    )


@pytest.mark.parametrize("kinds", [1, 3, 4, 5])
def test_near_identical_points_use_as_many_clusters_as_possible(spark, kinds):
    points_df = make_df(
        spark, "x double", [(0.1 + i / 10_000,) for i in range(kinds)] * 3
    )

    assignments = values(
        client_clusters.cluster_clients(points_df, ["x"])
        .select("x", "cluster")
        .distinct()
    )

    assert len(assignments) == kinds
    assert {cluster for _, cluster in assignments} == set(range(min(kinds, 4)))


def test_computes_client_features(spark):
    rows = [
        request(status=400),
        request(method="POST"),
        request(method="post"),
        request(path="/a"),
    ]
    features_df = client_clusters.compute_client_features(
        make_df(spark, "web_requests", rows)
    )
    assert values(features_df) == [("192.0.2.1", 4, 0.25, 0.25, 0.5)]


def test_non_watchlisted_probe_outscores_normal_traffic_despite_repetition(
    spark, tmp_path
):
    visits = [
        request(ip=f"v{n}", path=path)
        for n in range(63)
        for path in ("/", f"/goods/item{n}-{n}")
    ]
    probes = [request(ip="prober", path="/x/../../keys")] * 500
    append_input_file(
        tmp_path,
        "web_requests",
        [*visits, *probes, request(ip=None, path=None, ua=None)],
    )

    scored_df = web.score_web_request_anomalies(spark, str(tmp_path))

    assert scored_df.where("score >= 0").count() == len(visits) + len(probes) + 1
    assert max(values(scored_df.where("ip LIKE 'v%'"), "score")) < 0.1
    probe_df = (
        scored_df.where("ip = 'prober'")
        .select("score", "rarest_trait", "watch_listed")
        .distinct()
    )
    assert values(probe_df) == [(pytest.approx(math.log2(65 / 2)), "path_shape", False)]


def test_probes_outscore_normal_paths_with_the_same_prefix(spark, tmp_path):
    normal_paths = ["/assets/app.js", "/assets/site.css", "/assets/app.js?v=1"]
    probe_paths = [
        "/assets/shell.php",
        "/assets/backup.sql",
        "/assets/shell.js",
        "/assets/app.js?cmd=1",
    ]
    visits = [
        request(ip=f"v{n}", path=path)
        for n in range(60)
        for path in (*normal_paths, f"/goods/{'x' * (n + 1)}")
    ]
    append_input_file(
        tmp_path,
        "web_requests",
        [*visits, *(request(ip="prober", path=path) for path in probe_paths)],
    )

    scores = dict(
        values(
            web.score_web_request_anomalies(spark, str(tmp_path)), "path", "path_score"
        )
    )

    assert min(map(scores.pop, probe_paths)) > 4
    assert max(scores.values()) < 0.1


def test_columns_are_resolved_through_names_aliases_subqueries_and_wildcards(spark):
    catalog = {"people": ("name", "mail"), "staff": ("name", "pay")}
    # Brackets mark columns used only to filter, join or sort; a trailing * marks columns from wildcard expansion.
    expected = {
        "SELECT name FROM public.people WHERE mail = 'x'": "[people.mail] people.name",
        'SELECT "p"."mail" FROM "Public"."people" AS "p"': "people.mail",
        "SELECT s.name FROM people p,staff s ORDER BY pay": "staff.name [staff.pay]",
        "SELECT  *\nFROM people -- nowhere": "people.mail* people.name*",
        "SELECT s.*, 1 FROM people JOIN staff s USING (id)": "staff.name* staff.pay*",
        "SELECT count(*), id * 2 FROM people": "",
        "SELECT 'name' /* mail */, id AS name FROM people": "",
        "SELECT * FROM (SELECT max(pay) AS top FROM staff) t": "staff.pay",
        "SELECT * FROM orders WHERE id IN (SELECT id FROM people WHERE lower(mail) = '')": "[people.mail]",
        "SELECT name FROM staff WHERE EXISTS (SELECT * FROM people p WHERE p.id = staff.pay)": "staff.name [staff.pay]",
        "SELECT t.name FROM (SELECT * FROM staff) t WHERE pay > 1": "staff.name* [staff.pay]",
        "SELECT count(*) FROM (SELECT * FROM staff) t": "",
        "WITH w AS (SELECT * FROM staff) SELECT to_json(w) FROM w": "staff.name* staff.pay*",
        "SELECT 1, 2 UNION (SELECT * FROM staff)": "staff.name* staff.pay*",
        "CREATE TABLE spool AS (SELECT * FROM (SELECT * FROM staff) t)": "staff.name* staff.pay*",
        "WITH w AS (SELECT mail FROM people) SELECT name FROM w": "people.mail",
        "SELECT name FROM people UNION ALL (SELECT pay FROM staff)": "people.name staff.pay",
        "SELECT row_to_json(p) FROM people p": "people.mail* people.name*",
        "SELECT substring(mail FROM 2) FROM people": "people.mail",
        "COPY staff TO STDOUT": "staff.name* staff.pay*",
        "COPY staff (pay) TO STDOUT": "staff.pay",
        "COPY (TABLE staff) TO STDOUT": "staff.name* staff.pay*",
        "CREATE TABLE spool AS SELECT mail FROM people; DROP TABLE staff": "people.mail",
        "UPDATE staff SET pay = 1 RETURNING name": "staff.name",
        "UPDATE staff SET pay = 1": "",
        "UPDATE spool SET v = s.pay FROM staff s WHERE s.name = spool.k": "[staff.name] staff.pay",
        "UPDATE staff SET pay = (SELECT max(mail) FROM people)": "people.mail",
        "DELETE FROM spool USING people p WHERE p.mail = spool.k": "[people.mail]",
        r"SELECT E'it\'s', mail FROM people WHERE id = ''": "people.mail",
        "SELECT $$'$$, $x$ name $$ $x$, mail FROM people WHERE id IN ($1, '')": "people.mail",
        "WITH people AS (SELECT 1 AS x) SELECT * FROM people": "",
        "WITH people AS (SELECT mail FROM people) SELECT * FROM people": "people.mail",
        "WITH staff (x) AS (SELECT 1) SELECT pay FROM public.staff": "staff.pay",
        "GRANT SELECT ON people TO name": "",
        "SELECT ((mail FROM people": "people.mail",
        f"SELECT pay FROM staff WHERE id IN ({', '.join(map(str, range(20_000)))})": "staff.pay",
    }
    queries_df = make_df(spark, "text string", [(query,) for query in expected])
    normalized_df = queries_df.withColumn(
        "code", column_exposure.normalize_statement(F.col("text"))
    )
    columns_by_query = defaultdict(list)
    for _, query, table, column, is_selected, is_wildcard in values(
        normalized_df.join(
            column_exposure.resolve_columns(normalized_df, catalog), "code"
        )
    ):
        columns_by_query[query].append(
            f"{table}.{column}{'*' * is_wildcard}"
            if is_selected
            else f"[{table}.{column}]"
        )

    assert {query: " ".join(columns_by_query[query]) for query in expected} == expected


def test_exposure_aggregates_per_account_and_reports_keyword_rule_misses(
    spark, tmp_path
):
    rows = [
        statement("SELECT iban FROM paiements WHERE id = 1", 5, rows_returned=2)
    ] * 2
    rows += [
        statement("SELECT iban FROM public.paiements", 9, rows_returned=40),
        statement(None),
    ]
    rows += [
        statement("SELECT 1 FROM paiements WHERE iban = 'ZZ00'", 1, rows_returned=99)
    ]
    append_input_file(tmp_path, "sql_audit", rows)
    for name in audit.BUSINESS_TABLES.values():
        append_input_file(tmp_path, name, [{"id": 1, "iban": "ZZ00"}, {"id": 2}])

    assert values(audit.sql_column_exposure(spark, str(tmp_path))) == [
        ("clerk", "paiements", "iban", 4, 3, 0, 1, 44, at(1), at(9), 1)
    ]
