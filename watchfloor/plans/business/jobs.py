"""Jobs over the business tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.operators import records
from watchfloor.operators.rows import union_all
from watchfloor.operators.unique_load import insert_if_absent
from watchfloor.sources import folders
from watchfloor.sources.schemas import TABLE_SCHEMAS
from watchfloor.sources.tables import read_table
from watchfloor.sources.workspace import run_in_parallel, make_shared_path

log = logging.getLogger(__name__)

VALIDATED_STATUS = "validé"
UNIQUE_CLIENT_COLUMNS = ("email", "numero_client")


def client_bulk_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load staged clients into ``clients`` and return the insert status of each row.

    Rows whose email or client number already exists are skipped. The table is initialised from ``client_accounts``
    if it does not yet exist in the output directory.
    """
    path = f"{output_dir or make_shared_path(spark, 'load')}/clients"
    if not folders.glob_paths(spark, f"{folders.escape_glob(path)}/*.parquet"):
        read_table(spark, data_dir, "client_accounts").write.mode("append").parquet(
            path
        )
    intake_df = read_table(spark, data_dir, "client_intake").withColumn(
        "created_at", F.localtimestamp()
    )
    result = insert_if_absent(
        intake_df,
        path,
        TABLE_SCHEMAS["client_accounts"],
        UNIQUE_CLIENT_COLUMNS,
        order="intake_id",
    )
    log.info(
        "Inserted %d clients and skipped %d; the table holds %d",
        result.inserted,
        result.skipped,
        result.stored,
    )
    return intake_df.join(result.ids, "intake_id", "left").selectExpr(
        "intake_id",
        *UNIQUE_CLIENT_COLUMNS,
        "id IS NOT NULL AS inserted",
        "id AS client_id",
    )


def select_payments(
    spark: SparkSession, data_dir: str, min_amount: int = 1000, max_amount: int = 5000
) -> DataFrame:
    """Extract the validated payments within an amount range, excluding card and bank details."""
    columns = ["id", "client_id", "montant", "devise", "created_at"]
    payments_df = read_table(spark, data_dir, "paiements")
    return records.select_records(
        payments_df, columns, statut=VALIDATED_STATUS, montant=(min_amount, max_amount)
    )


def business_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the four business tables, plus the count and average amount of validated payments."""

    def count_rows(table_name: str) -> DataFrame:
        return read_table(spark, data_dir, table_name).agg(F.count("*"))

    is_validated = F.col("statut") == VALIDATED_STATUS
    payment_stats_df = read_table(spark, data_dir, "paiements").agg(
        F.count("*").alias("payment_rows"),
        F.count_if(is_validated).alias("validated_payments"),
        records.exact_mean(F.when(is_validated, F.col("montant"))).alias(
            "validated_average"
        ),
    )
    return payment_stats_df.select(
        count_rows("client_accounts").scalar().alias("client_rows"),
        "payment_rows",
        count_rows("contrats").scalar().alias("contract_rows"),
        count_rows("employes").scalar().alias("staff_rows"),
        "validated_payments",
        "validated_average",
    )


def business_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contracts by type, payments by status and staff by department."""
    agg_specs = {
        "contrats": ("type_contrat", {"average": records.exact_mean("valeur")}),
        "paiements": (
            "statut",
            {"total": F.sum(F.col("montant").cast("decimal(18,2)"))},
        ),
        "employes": ("departement", {}),
    }
    totals_df = union_all(
        records.category_totals(
            read_table(spark, data_dir, name), group_col, **aggs
        ).withColumn("origin", F.lit(name))
        for name, (group_col, aggs) in agg_specs.items()
    )
    return totals_df.select("origin", "category", "records", "average", "total")


def new_clients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients created in each calendar month."""
    monthly_counts_df = records.monthly_counts(
        read_table(spark, data_dir, "client_accounts"), "created_at"
    )
    return monthly_counts_df.withColumnRenamed("count", "new_clients")


def paged_exports(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate the client, payment and staff tables using a deterministic sort order."""
    sort_keys = {
        "client_accounts": ["id"],
        "paiements": ["id"],
        "employes": [F.desc_nulls_first("salaire"), "id"],
    }

    def paginate_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name).select(
            "id", *(["salaire"] if table_name == "employes" else [])
        )
        paginated_df = records.paginate(df, sort_keys[table_name], page_size)
        return paginated_df.select(
            F.lit(table_name).alias("listing"), "id", "page_no", "place"
        )

    return union_all(
        run_in_parallel(
            spark, *(partial(paginate_table, table_name) for table_name in sort_keys)
        )
    )
