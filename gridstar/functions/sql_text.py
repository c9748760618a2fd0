"""The cleaning rules written as DuckDB SQL expressions.

Reference SQL for the jobs is built from these snippets, so each rule is
stated once for the SQL side as it is once for the Spark side.
"""

from __future__ import annotations

# Unicode whitespace for an RE2 character class.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]"
_TIME = r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?"
_ISO = rf"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_TIME}$"
_DMY_SLASH = rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){_TIME}$"
_DMY_DASH = rf"^([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{4}}){_TIME}$"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def city(x: str) -> str:
    return f"upper(strip_accents({trim(f'coalesce({x}, {chr(39) * 2})')}))"


def state(x: str) -> str:
    return f"nullif(upper({trim(x)}), '')"


def kind(x: str) -> str:
    return f"lower(strip_accents({trim(x)}))"


def parse_date(x: str) -> str:
    t = trim(f"CAST({x} AS VARCHAR)")

    def build(pattern: str, y: int, m: int, d: int) -> str:
        parts = [f"regexp_extract({t}, '{pattern}', {i})" for i in (y, m, d)]
        return f"WHEN regexp_matches({t}, '{pattern}') THEN try_cast({parts[0]} || '-' || {parts[1]} || '-' || {parts[2]} AS DATE)"

    return (f"(CASE {build(_ISO, 1, 2, 3)} {build(_DMY_SLASH, 3, 2, 1)} {build(_DMY_DASH, 3, 2, 1)} "
            f"ELSE NULL END)")


def year_month(x: str) -> str:
    return f"strftime({x}, '%Y-%m')"


def utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch({ts}) / 86400) AS INTEGER))"


# Current version of each reading: latest receipt, then the tie-break order.
CURRENT_READINGS = (
    "SELECT * FROM medicoes_energia QUALIFY row_number() OVER (PARTITION BY id_medicao ORDER BY "
    "recebido_em DESC, consumo_kwh DESC NULLS LAST, data_medicao DESC NULLS LAST, "
    "tipo_medicao DESC NULLS LAST, id_cliente DESC NULLS LAST) = 1"
)

# Usable current readings with a parsed date.
USABLE_READINGS = (
    f"SELECT id_cliente, {parse_date('data_medicao')} AS data, consumo_kwh FROM ({CURRENT_READINGS}) "
    f"WHERE id_cliente IS NOT NULL AND {parse_date('data_medicao')} IS NOT NULL AND consumo_kwh IS NOT NULL"
)

# One place per customer: smallest (estado, cidade), nulls last.
CUSTOMER_PLACES = (
    f"SELECT id_cliente, estado, cidade FROM (SELECT DISTINCT id_cliente, {state('estado')} AS estado, "
    f"{city('cidade')} AS cidade FROM clientes) QUALIFY row_number() OVER "
    f"(PARTITION BY id_cliente ORDER BY estado NULLS LAST, cidade NULLS LAST) = 1"
)

# Readings joined to the customer's known place.
PLACED_READINGS = (
    f"SELECT u.id_cliente, u.data, u.consumo_kwh, p.estado, p.cidade FROM ({USABLE_READINGS}) u "
    f"JOIN ({CUSTOMER_PLACES}) p ON u.id_cliente = p.id_cliente WHERE p.estado IS NOT NULL"
)
