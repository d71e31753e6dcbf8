"""Reference SQL (DuckDB dialect) for decoding orders, used to test the plans.

The statements restate the decoding rules of ``ordertally.functions.decode``
independently of Spark: JSON shape, per-field token types and ranges, and
the ``malformed`` flag.  The other test statements build on these as
subqueries.
"""

from __future__ import annotations

_INT_FIELD = """CASE WHEN ty_{f} IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(s_{f} AS HUGEINT) BETWEEN {lo} AND {hi}
            THEN CAST(s_{f} AS {t}) END"""

_ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def json_order_decode_sql(source: str, keep: list[str]) -> str:
    """Decode column ``t`` of ``source`` into the seven order fields + malformed."""
    keep_sql = ", ".join(keep)
    fields = ["itemid", "count", "timestamp", "price", "orderid", "shopid", "region"]
    extract = ",\n".join(
        f"""CASE WHEN shape = 'object' THEN json_type(t, '$.{f}') END AS ty_{f},
            CASE WHEN shape = 'object' THEN json_extract_string(t, '$.{f}') END AS s_{f},
            CASE WHEN shape = 'object' THEN CAST(json_extract(t, '$.{f}') AS VARCHAR) END AS j_{f}"""
        for f in fields)
    itemid = _INT_FIELD.format(f="itemid", lo=-2147483648, hi=2147483647, t="INTEGER")
    count = _INT_FIELD.format(f="count", lo=-2147483648, hi=2147483647, t="INTEGER")
    orderid = _INT_FIELD.format(f="orderid", lo=-9223372036854775808, hi=9223372036854775807, t="BIGINT")
    shopid = _INT_FIELD.format(f="shopid", lo=-9223372036854775808, hi=9223372036854775807, t="BIGINT")
    ts = f"""CASE WHEN ty_timestamp IN ('UBIGINT', 'BIGINT')
                   AND TRY_CAST(s_timestamp AS HUGEINT) BETWEEN -9223372036854 AND 9223372036854
              THEN make_timestamp(CAST(s_timestamp AS BIGINT) * 1000000)
              WHEN ty_timestamp = 'VARCHAR' AND regexp_matches(s_timestamp, '{_ISO_TS}')
              THEN make_timestamp(epoch_us(CAST(s_timestamp AS TIMESTAMPTZ)))
         END"""
    price = """CASE WHEN ty_price IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(round(TRY_CAST(s_price AS DECIMAL(38, 9)), 2) AS DECIMAL(12, 2)) END"""
    region = """CASE WHEN ty_region = 'VARCHAR' THEN s_region
               WHEN ty_region IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN j_region END"""
    bad = " OR ".join(
        f"(ty_{f} IS NOT NULL AND ty_{f} <> 'NULL' AND {f if f != 'count' else chr(34) + 'count' + chr(34)} IS NULL)"
        for f in fields if f != "timestamp")
    return f"""
SELECT {keep_sql}, itemid, "count", "timestamp", price, orderid, shopid, region,
       (shape IN ('invalid', 'not_object') OR {bad}
        OR (ty_timestamp IS NOT NULL AND ty_timestamp <> 'NULL' AND "timestamp" IS NULL)) AS malformed
FROM (
  SELECT {keep_sql}, shape, ty_itemid, ty_count, ty_timestamp, ty_price, ty_orderid, ty_shopid, ty_region,
         {itemid} AS itemid,
         {count} AS "count",
         {ts} AS "timestamp",
         {price} AS price,
         {orderid} AS orderid,
         {shopid} AS shopid,
         {region} AS region
  FROM (
    SELECT {keep_sql}, shape, {extract}
    FROM (
      SELECT {keep_sql}, t,
             CASE WHEN t IS NULL OR t = '' THEN 'empty'
                  WHEN NOT json_valid(t) THEN 'invalid'
                  WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
                  ELSE 'object' END AS shape
      FROM ({source}) AS src
    ) AS shaped
  ) AS extracted
) AS typed
"""


# One row per distinct message, decoded.
DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       make_timestamp(epoch_us("timestamp")) AS append_time,
       decode(value) AS t
FROM order_messages
"""

DECODED_MESSAGES_SQL = json_order_decode_sql(
    DISTINCT_MESSAGES_SQL, ["topic", '"partition"', '"offset"', "append_time"])

# Non-blank archived lines, decoded (BOM and surrounding white space removed).
ARCHIVE_TEXT_SQL = r"""
SELECT path, line_no,
       regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
FROM archive_lines
WHERE NOT regexp_matches(regexp_replace(line, '^' || chr(65279), ''), '^[ \t\n\x0B\f\r]*$')
"""

DECODED_ARCHIVE_LINES_SQL = json_order_decode_sql(ARCHIVE_TEXT_SQL, ["path", "line_no"])
