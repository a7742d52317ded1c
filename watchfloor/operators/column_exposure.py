"""Report which sensitive columns each account read by resolving the column references in its SQL statements.

Statements are first stripped of literals and deduplicated, so the expensive parsing runs once per normalized
statement. Each is split into SELECT blocks, and each column reference is resolved against the tables of its block.
Parsing uses regular expressions, not a SQL grammar: views are not expanded, tables are matched by unqualified name,
and an ambiguous column is attributed to every table in the block that it could belong to.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import map_lookup, record, saturating_sum
from watchfloor.functions.sql_text import mentions
from watchfloor.functions.text import WHITESPACE_CHARS, WORD_CHARS
from watchfloor.operators.rows import union_all, with_columns_evaluated_once
from watchfloor.sources.workspace import materialize

Catalog = Mapping[str, Sequence[str]]

# PII and financial columns, keyed by the table name used in audited SQL.
SENSITIVE_COLUMNS = {
    "clients": (
        "nom",
        "prenom",
        "email",
        "telephone",
        "adresse",
        "date_naissance",
        "numero_client",
    ),
    "contrats": ("reference", "valeur", "contenu"),
    "employes": ("nom", "prenom", "email_pro", "salaire", "numero_secu"),
    "paiements": ("numero_carte", "montant", "iban"),
}

_IDENTIFIER = f"[{WORD_CHARS}]++"
_QUALIFIED_NAME = f"[{WORD_CHARS}.]++"
_KEYWORDS_AFTER_TABLE = "join|inner|left|right|full|cross|natural|on|using|tablesample"
_KEYWORDS_AFTER_FROM = "where|group by|having|window|order by|limit|offset|fetch|for"
_ESCAPED_STRING = rf"e'(?<![{WORD_CHARS}]..)(?:[^'\\]++|\\.|'')*+'"
_DOLLAR_STRING = rf"(?<![{WORD_CHARS}$])(\$(?![0-9])[{WORD_CHARS}]*+\$).*?(?:\1|\z)"
_STRING = f"{_ESCAPED_STRING}|{_DOLLAR_STRING}|'[^']*+'"

# Strip comments and literals from lowercased SQL. These run on every statement; later rewrites only on distinct ones.
_NORMALIZE_REWRITES = (
    (
        rf"""(?s)(?=['"/$e-])(?:{_STRING}|--[^\n]*+|/\*.*?(?:\*/|\z)|"([^"]*+)")""",
        " $2 ",
    ),
    (rf"[0-9](?<![{WORD_CHARS}].)[0-9.]*+(?![{WORD_CHARS}])", "0"),
)
# Pad parentheses and commas with a single space, and remove spaces around dots.
_TOKENIZE_REWRITES = (
    (r"[(),;*]", " $0 "),
    (f"[{WHITESPACE_CHARS}]+", " "),
    (r" ?\. ?", "."),
    (r"\( [0, ]++\)", "[ 0 ]"),
)
# Convert other read statements to SELECT, and remove keywords that could be mistaken for SELECT clauses.
_TO_SELECT_REWRITES = (
    (rf"\bcopy ({_QUALIFIED_NAME}) \(([^()]*+)\) to\b", "select $2 from $1 where"),
    (rf"\bcopy ({_QUALIFIED_NAME}) to\b", "select * from $1 where"),
    (r"(\A ?|[(;] )table ", "$1select * from "),
    (r"\bexists \( select \*", "( select 0"),
    (r"\b(extract|substring|trim|overlay) \(([^()]*?)\bfrom\b", "$1 ($2,"),
    (r"\bdistinct from\b", "="),
    (" +", " "),
)
# Convert DML statements to SELECT after their subqueries are extracted. Columns that an UPDATE copies from other
# tables count as selected.
_DML_TARGET = rf"(?:only )?({_QUALIFIED_NAME}(?: (?:as )?(?!(?:set|using|where|values|select|returning)\b){_IDENTIFIER})?)"
_DML_TO_SELECT_REWRITES = (
    (
        rf"\b(update|delete from|insert into) {_DML_TARGET}([^;]*?) returning ([^;]*+)",
        "select $4 from $2 ; $1 $2$3",
    ),
    (rf"\bupdate {_DML_TARGET} set {_IDENTIFIER}([^;]*?) from ", "select 0$2 from "),
    (rf"\bdelete from {_DML_TARGET} using ", "select 0 from "),
)
_CTE = rf"(?:\bwith(?: recursive)?|,) ({_IDENTIFIER})(?: \[[^\]]*+\])? as (?:(?:not )?materialized )?subquery"
_STATEMENT_KEYWORD = " (?:select|with|update|delete|insert) "
_SUBQUERY = rf"\(({_STATEMENT_KEYWORD}[^()]*+)\)"
_NON_SUBQUERY_PARENS = rf"\((?!{_STATEMENT_KEYWORD})([^()]*+)\)"
# A parenthesized SELECT in these positions is a result of the statement, not an input to another query.
_SUBQUERY_AS_RESULT = r"(?:\A|;|\b(?:copy|union|intersect|except|all|(?:table|view|into) [^ ]+(?: as)?))[ \[]*subquery"
_TABLE_REFERENCE = rf"(?:\A|\bjoin |, )[\[ ]*+(?:only )?({_QUALIFIED_NAME})(?: (?:as )?(?!(?:{_KEYWORDS_AFTER_TABLE})\b)({_IDENTIFIER}))?"
_COLUMN_REFERENCE = (
    rf"(?<![{WORD_CHARS}.:])(?<! as )(?:({_IDENTIFIER})\.)*+"
    rf"({_IDENTIFIER}(?! \[)|(?<=\.)\*|(?<=select |distinct |all |, |\] )\*(?= ,| ?\z))"
)


def normalize_statement(text: Column) -> Column:
    """Lowercase a statement and strip its comments, literals and identifier quotes."""
    return _apply_rewrites(F.lower(text), _NORMALIZE_REWRITES)


def resolve_columns(
    statements: DataFrame, catalog: Catalog = SENSITIVE_COLUMNS
) -> DataFrame:
    """Return one row per normalized statement (``code``) and catalog column that it reads.

    ``selected`` is true if the column appears in a select list at any level, rather than only in a filter, join or
    sort. ``through_star`` is true if it is read via ``*`` or a whole-row reference. A ``*`` in a subquery expands only
    to the columns that the statement references explicitly, unless the outer query also selects all columns.
    """

    def selects_all_columns(block: Column) -> Column:
        selected_names = F.filter(block["names"], lambda ref: ref["selected"])["name"]
        return F.arrays_overlap(
            selected_names, F.array_append(block["sources"]["alias"], "*")
        )

    blocks = with_columns_evaluated_once(
        statements, blocks=_parse_select_blocks(F.col("code"))
    ).select(
        "code",
        F.flatten("blocks.sources").alias("all_sources"),
        F.filter(
            F.flatten("blocks.names"),
            lambda ref: ref["name"].isin(*chain(*catalog.values())),
        ).alias("named"),
        F.exists(
            "blocks", lambda block: ~block["nested"] & selects_all_columns(block)
        ).alias("passes_on"),
        F.inline("blocks"),
    )
    column_refs = blocks.select("*", F.inline("names"))

    def filter_by_alias(sources_col: str, alias_col: str) -> Column:
        return F.filter(sources_col, lambda source: source["alias"] == F.col(alias_col))

    # Resolve a qualifier in its own block first, then in the rest of the statement.
    local_sources = filter_by_alias("sources", "qualifier")
    outer_sources = filter_by_alias("all_sources", "qualifier")
    row_sources = filter_by_alias("sources", "name")
    is_whole_row = (
        F.col("selected") & (F.col("qualifier") == "") & (F.size(row_sources) > 0)
    )
    sources = (
        F.when(is_whole_row, row_sources)
        .when(F.size(local_sources) > 0, local_sources)
        .when(F.size(outer_sources) > 0, outer_sources)
    )
    resolved_refs = column_refs.select(
        "code",
        "name",
        "selected",
        "named",
        F.expr("nested AND NOT passes_on AS narrowed"),
        ((F.col("name") == "*") | is_whole_row).alias("star"),
        F.explode(sources.otherwise(F.col("sources"))["table"]).alias("table_name"),
    )
    catalog_columns = map_lookup(
        F.col("table_name"),
        {table: F.lit(list(columns)) for table, columns in catalog.items()},
    )
    return (
        resolved_refs.withColumn("column_name", F.explode(catalog_columns))
        .withColumn(
            "uses",
            F.expr(
                "if(star AND narrowed, filter(named, use -> use.name = column_name), NULL)"
            ),
        )
        .filter("(star OR name = column_name) AND (uses IS NULL OR size(uses) > 0)")
        .withColumn("selected", F.expr("coalesce(array_max(uses.selected), selected)"))
        .groupBy("code", "table_name", "column_name")
        .agg(
            F.bool_or("selected").alias("selected"),
            F.bool_or("star").alias("through_star"),
        )
    )


def column_exposure(
    features: DataFrame, catalog: Catalog = SENSITIVE_COLUMNS
) -> DataFrame:
    """Aggregate statement counts by access type, and rows returned, per account and sensitive column."""
    statement_stats = materialize(
        features.filter(mentions(F.lower("query_text"), catalog))
        .groupBy(
            "user_db",
            normalize_statement(F.col("query_text")).alias("code"),
            "table_names",
        )
        .agg(
            F.count("*").alias("statements"),
            saturating_sum("rows_returned").alias("rows_returned"),
            F.min("event_time").alias("first_read"),
            F.max("event_time").alias("last_read"),
        )
    )

    def sum_if(condition: str, value_col: str = "statements") -> Column:
        return saturating_sum(F.when(F.expr(condition), F.col(value_col)))

    column_reads = statement_stats.join(
        materialize(
            resolve_columns(statement_stats.select("code").distinct(), catalog)
        ),
        "code",
    )
    return column_reads.groupBy("user_db", "table_name", "column_name").agg(
        F.sum("statements").alias("statements"),
        sum_if("selected").alias("selected"),
        sum_if("through_star").alias("through_star"),
        sum_if("NOT array_contains(table_names, table_name)").alias(
            "missed_by_word_rules"
        ),
        sum_if("selected", "rows_returned").alias("rows_returned"),
        F.min("first_read").alias("first_read"),
        F.max("last_read").alias("last_read"),
    )


def stored_values(
    tables: Mapping[str, DataFrame], catalog: Catalog = SENSITIVE_COLUMNS
) -> DataFrame:
    """Count the non-null values in each catalog column, an upper bound on what could have been exposed."""
    return union_all(
        tables[name]
        .agg(*(F.count(column).alias(column) for column in columns))
        .unpivot(
            [F.lit(name).alias("table_name")],
            list(columns),
            "column_name",
            "stored_values",
        )
        for name, columns in catalog.items()
    )


def _apply_rewrites(text: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, rewrite: F.regexp_replace(acc, *rewrite), rewrites, text)


def _parse_select_blocks(sql: Column) -> Column:
    """Parse the clauses of each SELECT. Subqueries are extracted innermost first and replaced with a placeholder."""

    def extract_subqueries(state: Column, _: Column) -> Column:
        remaining = _apply_rewrites(
            state["rest"], [(_SUBQUERY, "subquery"), (_NON_SUBQUERY_PARENS, "[$1]")]
        )
        subqueries = F.concat(
            state["lifted"], F.regexp_extract_all(state["rest"], F.lit(_SUBQUERY), 1)
        )
        has_parens = state["rest"].rlike(r"\([^()]*+\)")
        return F.when(
            state["going"], record(rest=remaining, lifted=subqueries, going=has_parens)
        ).otherwise(state)

    def parse_blocks(text: Column, is_nested: Column, cte_names: Column) -> Column:
        rewritten = _apply_rewrites(
            text, [*_DML_TO_SELECT_REWRITES, (r"\b(union|intersect|except)\b", ";")]
        )
        selects = F.regexp_extract_all(rewritten, F.lit(r"\bselect [^;]*+"), 0)
        return F.transform(
            selects, lambda block: _parse_clauses(block, is_nested, cte_names)
        )

    def finalize(state: Column) -> Column:
        main_query = state["rest"]
        no_ctes = F.array().cast("array<string>")
        subquery_blocks = parse_blocks(
            F.array_join(state["lifted"], ";"),
            ~main_query.rlike(_SUBQUERY_AS_RESULT),
            no_ctes,
        )
        return F.concat(
            subquery_blocks,
            parse_blocks(
                main_query,
                F.lit(False),
                F.regexp_extract_all(main_query, F.lit(_CTE), 1),
            ),
        )

    initial_state = record(
        rest=_apply_rewrites(sql, _TOKENIZE_REWRITES + _TO_SELECT_REWRITES),
        lifted=F.array().cast("array<string>"),
        going=True,
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), F.regexp_count(sql, F.lit(r"\("))),
        initial_state,
        extract_subqueries,
        finalize,
    )


def _parse_clauses(block: Column, is_nested: Column, cte_names: Column) -> Column:
    """Parse a block's ``sources`` (table and alias) and column references (``names``). CTEs shadow table names."""
    select_list = F.substring_index(block, " from ", 1)
    other_clauses = F.substr(block, F.length(select_list) + 1)
    from_clause = F.regexp_extract(
        other_clauses, rf"\A from (.*?)(?: (?:{_KEYWORDS_AFTER_FROM})\b|\z)", 1
    )

    def zip_capture_groups(text: Column, pattern: str, combine) -> Column:
        return F.zip_with(
            *(F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)),
            combine,
        )

    def extract_column_refs(text: Column, selected: bool) -> Column:
        return zip_capture_groups(
            text,
            _COLUMN_REFERENCE,
            lambda qualifier, name: record(
                qualifier=qualifier, name=name, selected=selected
            ),
        )

    def build_source(name: Column, alias: Column) -> Column:
        table = F.substring_index(name, ".", -1)
        base_table = F.when(~F.array_contains(cte_names, name), table)
        return record(
            table=base_table, alias=F.when(alias == "", table).otherwise(alias)
        )

    return record(
        nested=is_nested,
        sources=zip_capture_groups(from_clause, _TABLE_REFERENCE, build_source),
        names=F.array_union(
            extract_column_refs(select_list, True),
            extract_column_refs(other_clauses, False),
        ),
    )
