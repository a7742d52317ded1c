"""Test investigations on both sides of their thresholds, using small synthetic inputs and hand-computed results."""

import ipaddress
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    at,
    append_input_file,
    make_df,
    host_alert,
    request,
    sample,
    statement,
    values,
)
from watchfloor.functions.addresses import get_subnet, parse_ip_address
from watchfloor.plans.catalog import discover_jobs
from watchfloor.sources.schemas import EVENT, TABLE_SCHEMAS


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns its sorted rows. Other tables are empty."""

    def run_job(job: str, *options: str, **tables: list) -> list:
        for name in TABLE_SCHEMAS:
            append_input_file(tmp_path, name, tables.get(name, []))
        return values(discover_jobs()[job](spark, str(tmp_path), *options))

    return run_job


def test_ip_address_parsing_matches_standard_library(spark):
    def get_expected_subnet(text: str) -> str | None:
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        address = getattr(address, "ipv4_mapped", None) or address
        return str(
            ipaddress.ip_network(
                (address, 24 if address.version == 4 else 64), strict=False
            )
        )

    rng = Random(1)
    groups = ["0", "0", "0000", "1", "Ab0", "ffff", "FFFF", "10", "", ""]
    groups += ["12345", "1.2.3.4", "255.0.0.256", "01.2.3.4", " 1"]
    texts = {
        ":".join(rng.choices(groups[:pool_size], k=rng.randrange(10)))
        for pool_size in (8, 10, 15) * 1400
    }
    texts |= {
        "::ffff:1.2.3.4",
        "0:0:0:0:0:FFFF:102:304",
        "::1.2.3.4",
        "1:2:3:4:5:6:7::",
        "1.2.3.4\n",
        "::",
        "[::1]",
    }

    parsed_df = make_df(spark, "text string", zip(texts)).withColumn(
        "address", parse_ip_address(F.col("text"))
    )

    subnets_df = parsed_df.select(
        "text",
        F.when(F.isnotnull("address"), get_subnet(F.col("address"))).alias("network"),
    )
    assert dict(values(subnets_df)) == {
        text: get_expected_subnet(text) for text in texts
    }
