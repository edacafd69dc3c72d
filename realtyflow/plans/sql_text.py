"""DuckDB SQL text used as an independent statement of what queries return.

The DuckDB statements beside each query are built from these pieces:
the same typing rules (strip, dates, numbers, missing tokens) written in
DuckDB's dialect, so a test can run them over the same tables and compare.
"""

from __future__ import annotations

from realtyflow.functions.coerce import ISO_DATE_PATTERN, NUMBER_PATTERN
from realtyflow.schema import KEY, MISSING_TOKENS

_SPACE = r"[\s\pZ\x{85}]"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def ts(c: str) -> str:
    s = strip(c)
    return (f"(CASE WHEN regexp_full_match({s}, '{ISO_DATE_PATTERN[1:-1]}') "
            f"THEN timezone('UTC', TRY_CAST({s} AS TIMESTAMPTZ)) "
            rf"WHEN regexp_full_match({s}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') "
            f"THEN try_strptime({s}, '%m/%d/%Y') "
            rf"WHEN regexp_full_match({s}, '\d{{8}}') THEN try_strptime({s}, '%Y%m%d') END)")


def num(c: str) -> str:
    s = strip(c)
    return (f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN[1:-1]}') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def missing(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"({c} IS NULL OR {c} IN ({tokens}))"


def unknown(c: str) -> str:
    return f"COALESCE(NULLIF({strip(c)}, ''), 'Unknown')"


def ledger_cte(name: str, table: str, prefix: str, fields, present) -> str:
    """CTE ``name``: the last export row per stripped key, exactly the ledger fields."""
    cols = []
    for f in fields:
        if f == KEY:
            cols.append(f"{strip(KEY)} AS {KEY}")
        elif f in present:
            cols.append(f)
        else:
            cols.append(f"CAST(NULL AS VARCHAR) AS {f}")
    return (f"{name} AS (SELECT {', '.join(fields)} FROM (SELECT {', '.join(cols)}, "
            f"row_number() OVER (PARTITION BY {strip(KEY)} ORDER BY export_file DESC, line_no DESC) AS rn "
            f"FROM {table} WHERE starts_with(export_file, '{prefix}')) WHERE rn = 1)")


def rates_cte(name: str = "monthly") -> str:
    return (f"{name} AS (SELECT strftime(d, '%Y-%m') AS year_month, avg(r) AS rate_30yr_fixed FROM ("
            r"SELECT try_strptime(observation_date, '%Y-%m-%d') AS d, "
            rf"CASE WHEN regexp_full_match({strip('MORTGAGE30US')}, '[+-]?(\d+(\.\d*)?|\.\d+)') "
            f"THEN TRY_CAST({strip('MORTGAGE30US')} AS DOUBLE) END AS r FROM rate_observations "
            r"WHERE regexp_full_match(observation_date, '\d{4}-\d{2}-\d{2}')) "
            "WHERE d IS NOT NULL AND r IS NOT NULL GROUP BY 1)")


# Columns of the landed export tables; ledger fields they lack are null.
LISTING_EXPORT_COLUMNS = (
    "ListingKey", "ListingKeyNumeric", "ListingId", "MlsStatus", "PropertyType", "PropertySubType",
    "ListingContractDate", "PurchaseContractDate", "ContractStatusChangeDate", "CloseDate",
    "OriginalListPrice", "ListPrice", "ClosePrice", "DaysOnMarket", "LivingArea", "BedroomsTotal",
    "BathroomsTotalInteger", "YearBuilt", "LotSizeSquareFeet", "LotSizeAcres", "GarageSpaces",
    "ParkingTotal", "AssociationFee", "AssociationFeeFrequency", "Levels", "FireplaceYN",
    "NewConstructionYN", "Latitude", "Longitude", "UnparsedAddress", "StreetNumberNumeric", "City",
    "PostalCode", "CountyOrParish", "StateOrProvince", "MLSAreaMajor", "SubdivisionName",
    "ElementarySchool", "ListAgentFirstName", "ListAgentLastName", "ListAgentFullName",
    "ListOfficeName", "BuyerOfficeName", "BuyerAgentMlsId", "TaxAnnualAmount", "TaxYear",
    "BuilderName", "LotSizeDimensions",
)
SOLD_EXPORT_COLUMNS = LISTING_EXPORT_COLUMNS + (
    "BuyerAgentAOR", "ListAgentAOR", "Flooring", "ViewYN", "WaterfrontYN", "BasementYN",
    "PoolPrivateYN", "ListAgentEmail", "OriginatingSystemName", "OriginatingSystemSubName",
)


def listings_cte(name: str = "listings") -> str:
    from realtyflow.schema import LISTINGS
    return ledger_cte(name, LISTINGS.export_table, LISTINGS.prefix, LISTINGS.fields,
                      LISTING_EXPORT_COLUMNS)


def sold_cte(name: str = "sold") -> str:
    from realtyflow.schema import SOLD
    return ledger_cte(name, SOLD.export_table, SOLD.prefix, SOLD.fields, SOLD_EXPORT_COLUMNS)


def long_ledger(cte: str, fields) -> str:
    cols = ", ".join(f for f in fields if f != KEY)
    return (f"SELECT {KEY}, field, value FROM {cte} "
            f"UNPIVOT INCLUDE NULLS (value FOR field IN ({cols}))")


def negative_timeline() -> str:
    """The negative-timeline flag over a ledger's raw text columns."""
    listed, purchase, close = ts("ListingContractDate"), ts("PurchaseContractDate"), ts("CloseDate")
    return (f"(COALESCE({listed} > {close}, false) OR COALESCE({purchase} > {close}, false) "
            f"OR COALESCE({listed} > {purchase}, false) OR COALESCE({num('DaysOnMarket')} < 0, false))")


def audit_projection(cte: str, dataset: str, extra: dict[str, str] | None = None) -> str:
    """Typed quality projection with the four flags, as the audit defines them.

    ``extra`` maps further output names to expressions over the raw ledger.
    """
    from realtyflow.schema import AUDIT_NUMBER_FIELDS, DATE_FIELDS
    extra = extra or {}
    typed = ", ".join([f"{ts(f)} AS {f}" for f in DATE_FIELDS]
                      + [f"{num(f)} AS {f}" for f in AUDIT_NUMBER_FIELDS]
                      + [f"{e} AS {name}" for name, e in extra.items()])
    carried = "".join(f", {name}" for name in extra)
    return (f"SELECT '{dataset}' AS Dataset, {KEY}, CloseDate, PurchaseContractDate, "
            "ListingContractDate, ContractStatusChangeDate, ClosePrice, OriginalListPrice, "
            "LivingArea, DaysOnMarket, BedroomsTotal, BathroomsTotalInteger, Latitude, Longitude, "
            f"{flag_columns()}{carried} FROM (SELECT {KEY}, {typed} FROM {cte})")


def flag_columns() -> str:
    """The four quality flags over typed date and number columns of the same names."""
    return ("COALESCE(ListingContractDate > CloseDate, false) AS listing_after_close_flag, "
            "COALESCE(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag, "
            "(COALESCE(ListingContractDate > CloseDate, false) OR COALESCE(PurchaseContractDate > CloseDate, false) "
            " OR COALESCE(ListingContractDate > PurchaseContractDate, false) OR COALESCE(DaysOnMarket < 0, false)) "
            "AS negative_timeline_flag, "
            "(Latitude IS NULL OR Longitude IS NULL OR Latitude = 0 OR Longitude = 0 OR Longitude > 0 "
            " OR Latitude NOT BETWEEN 32 AND 42 OR Longitude NOT BETWEEN -125 AND -114) "
            "AS invalid_coordinates_flag")


def curated_sql(spec) -> str:
    """The curated ledger when no whitelisted column is sparse: typed columns, flags, month, rate."""
    from realtyflow.schema import DASHBOARD_FIELDS, DATE_FIELDS, NUMBER_FIELDS, REQUIRED_FIELDS
    cols = list(REQUIRED_FIELDS) + [f for f in DASHBOARD_FIELDS
                                    if f not in REQUIRED_FIELDS and f in spec.fields]
    typed = ", ".join(f"{ts(f)} AS {f}" if f in DATE_FIELDS
                      else f"{num(f)} AS {f}" if f in NUMBER_FIELDS else f for f in cols)
    ledger = listings_cte("ledger") if spec.name == "listings" else sold_cte("ledger")
    month = f"strftime(t.{spec.date_column}, '%Y-%m')"
    return (f"WITH {ledger}, {rates_cte()} SELECT t.*, {flag_columns()}, {month} AS year_month, "
            f"m.rate_30yr_fixed FROM (SELECT {typed} FROM ledger) t "
            f"LEFT JOIN monthly m ON m.year_month = {month}")


def audit_cte(name: str = "audit") -> str:
    return (f"{listings_cte()}, {sold_cte()}, {name} AS ({audit_projection('listings', 'listings')} "
            f"UNION ALL {audit_projection('sold', 'sold')})")


def feed_records_sql(fields) -> str:
    """Feed records, one row per element of each page's value array, fields as text."""
    cols = []
    for f in fields:
        e = f"json_extract_string(elem, '$.{f}')"
        cols.append(f"{strip(e) if f == KEY else e} AS {f}")
    return ("SELECT page_id, (pos - 1)::BIGINT AS position, ledger, batch_id, page_no, "
            + ", ".join(cols) + " FROM (SELECT page_id, ledger, batch_id, page_no, "
            "unnest(items) AS elem, generate_subscripts(items, 1) AS pos FROM ("
            "SELECT page_id, ledger, batch_id, page_no, json_extract(body, '$.value[*]') AS items "
            "FROM feed_pages))")
