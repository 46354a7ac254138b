"""Reference SQL (DuckDB dialect) over the landed tables, for checking jobs independently.

Each statement reads the landed tables registered as views under their names
and states what the job of the same name returns.  Only jobs whose result
SQL can state without re-implementing the pipeline have one.
"""

# Python's str.isspace() characters, as a DuckDB regex class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _clean(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


VALIDATE_ID_SQL = f"""
select record_id,
       case when regexp_full_match(upper({_clean('nct_id')}), 'NCT[0-9]{{8}}')
            then upper({_clean('nct_id')}) end as nct_id,
       coalesce(regexp_full_match(upper({_clean('nct_id')}), 'NCT[0-9]{{8}}'), false) as valid
from partner_trials
"""

STANDARDIZE_ENUM_SQL = f"""
select record_id,
       trim(regexp_replace(upper({_clean('overall_status')}), '({_WS}|[-,/])+', '_', 'g'), '_') as status
from partner_trials
"""

PARSE_SEX_SQL = f"""
with t as (select record_id, upper({_clean('gender')}) as u from partner_trials)
select record_id,
       case u when 'ALL' then 'ALL' when 'MALE' then 'MALE' when 'FEMALE' then 'FEMALE'
              when 'M' then 'MALE' when 'F' then 'FEMALE' end as sex,
       u is not null and u not in ('ALL', 'MALE', 'FEMALE', 'M', 'F') as invalid
from t
"""

DURATION_DAYS_SQL = """
select record_id, cast(completion_date - start_date as integer) as duration_days
from partner_trials
"""

SPLIT_LIST_SQL = f"""
select record_id,
       coalesce(list_filter(list_transform(string_split(conditions, '|'), lambda x: {_clean('x')}),
                            lambda x: x is not null), []) as items
from partner_trials
"""

SQL_SCAN_SQL = """
select r.request_id, p.*
from ingest_requests r
join partner_trials p
  on p.extract_batch = cast(regexp_extract(r.query, '(?i)extract_batch\\s*=\\s*([0-9]+)', 1) as integer)
where r.source_type = 'sql'
"""

def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '')")


def _entries(cell: str) -> str:
    return (f"coalesce(list_filter(list_transform(string_split({cell}, '|'), lambda x: {_clean('x')}), "
            f"lambda x: x is not null), [])")


FLAT_CONDITIONS_SQL = f"""
with t as (
  select record_id, list_transform({_entries('conditions')}, lambda x: {_title('x')}) as names
  from partner_trials
)
select record_id, list_filter(names, lambda x, i: list_position(names, x) = i) as conditions
from t
"""

FLAT_SPONSORS_SQL = f"""
select record_id,
       list_transform({_entries('sponsors')},
                      lambda x, i: {{'name': x, 'agency_class': cast(null as varchar),
                                     'role': case when i = 1 then 'LEAD' else 'COLLABORATOR' end}}) as sponsors
from partner_trials
"""

FLAT_LOCATIONS_SQL = f"""
with t as (
  select record_id,
         list_transform({_entries('locations')},
                        lambda x: list_transform(string_split(x, ','), lambda p: {_strip('p')})) as parts
  from partner_trials
)
select record_id,
       list_transform(parts, lambda p: {{
           'facility': p[1],
           'city': case when len(p) >= 4 then p[len(p) - 2] end,
           'state': case when len(p) >= 3 then p[len(p) - 1] end,
           'country': case when len(p) >= 2 then {_title('p[len(p)]')} end}}) as locations
from t
"""

REFERENCE_SQL = {
    "validate_id": VALIDATE_ID_SQL,
    "standardize_enum": STANDARDIZE_ENUM_SQL,
    "parse_sex": PARSE_SEX_SQL,
    "duration_days": DURATION_DAYS_SQL,
    "split_list": SPLIT_LIST_SQL,
    "sql_scan": SQL_SCAN_SQL,
    "flat_conditions": FLAT_CONDITIONS_SQL,
    "flat_sponsors": FLAT_SPONSORS_SQL,
    "flat_locations": FLAT_LOCATIONS_SQL,
}
