"""DuckDB expression text mirroring ``functions.parse``, used by the
reference SQL that states what each query returns."""


def date_text(x: str) -> str:
    """Lenient date parse of feed text (``YYYY-MM-DD[T...]``, else NULL)."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T.*)?$') "
        f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def money_text(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(18,2))"


def key60(*parts: str) -> str:
    """First 15 hex digits of the MD5 of the parts joined by '||'."""
    return f"CAST(('0x' || substr(md5(concat_ws('||', {', '.join(parts)})), 1, 15)) AS BIGINT)"


def valid_npi(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9]{{10}}'), false)"


def repaired(source: str) -> str:
    """Header rows of ``source`` with the rendering provider repaired for
    column-shifted professional rows."""
    return f"""
SELECT *,
  CASE WHEN _shift THEN rendering_bill_provider_first ELSE rendering_bill_provider_last END AS rendering_last,
  CASE WHEN _shift THEN rendering_bill_provider_state_1 ELSE rendering_bill_provider_first END AS rendering_first,
  CASE WHEN _shift THEN NULL ELSE rendering_bill_provider_state_1 END AS rendering_state,
  rendering_bill_provider_4 AS rendering_npi
FROM (SELECT *, (claim_type = 'professional' AND coalesce(rendering_bill_provider_last = 'N', false)
                 AND NOT {valid_npi('rendering_bill_provider_4')}) AS _shift FROM {source})
"""


REPAIRED_HEADERS = repaired("bill_headers")
