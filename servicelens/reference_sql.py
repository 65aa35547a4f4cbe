"""Reference SQL: independent DuckDB statements of what the core jobs return.

Each statement runs over the input tables registered as views under their own
names. They restate the jobs' definitions in plain SQL and serve as test
oracles; the same fixed-point summing and half-up rounding are used, so both
sides produce the same numbers.
"""

from __future__ import annotations


def _r(expr: str, d: int) -> str:
    """Round half up to ``d`` decimals."""
    s = 10**d
    return f"(floor(({expr}) * {s}.0 + 0.5) / {s}.0)"


def _fsum(expr: str) -> str:
    """Order-independent sum of a fractional expression."""
    return f"(sum(({expr})::DECIMAL(30, 12))::DOUBLE)"


def _hours(col: str = "minutes") -> str:
    return f"(sum({col})::BIGINT::DOUBLE / 60.0)"


# Unicode white space, as Java's (?U)\s sees it: RE2 \s plus separators, VT and NEL.
_NON_SPACE = r"[^\s\pZ\x{0B}\x{85}]"

# The newest deal snapshot, one row per deal (lowest pos), and its client.
CURRENT_DEALS_CTE = """
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.*, row_number() OVER (
            PARTITION BY deal_id ORDER BY pos, revenue NULLS LAST, name NULLS LAST) AS rn
        FROM deals d
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM deals)
    ) WHERE rn = 1
),
deal_client AS (
    SELECT c.deal_id, c.name AS deal_name,
           CASE WHEN co.company_id IS NOT NULL THEN c.company_id END AS client_id,
           co.name AS client_name
    FROM cur c LEFT JOIN companies co ON co.company_id = c.company_id
)"""

SERVICE_CTE = """
svc AS (
    SELECT s.*, st.name AS service_type, dc.deal_id AS cur_deal_id, dc.deal_name, dc.client_id, dc.client_name
    FROM services s
    LEFT JOIN service_types st ON st.service_type_id = s.service_type_id
    LEFT JOIN deal_client dc ON dc.deal_id = s.deal_id
)"""

ENRICHED_CTE = f"""
team_of AS (
    SELECT person_id, team FROM (
        SELECT m.person_id, coalesce(t.name, 'Unknown') AS team,
               row_number() OVER (PARTITION BY m.person_id ORDER BY t.pos DESC, t.team_id DESC) AS rn
        FROM teams t, unnest(t.members) AS m(person_id)
        WHERE m.person_id IS NOT NULL
    ) WHERE rn = 1
),
e0 AS (
    SELECT entry_id, person_id, service_id, entry_date,
           strftime(entry_date, '%Y-%m') AS month,
           coalesce("time", 0) AS minutes,
           coalesce(billable_time, 0) AS billable_minutes,
           coalesce(regexp_matches(note, '{_NON_SPACE}'), false) AS has_note,
           note, approved,
           cost::DOUBLE / 100.0 AS cost,
           work_cost::DOUBLE / 100.0 AS work_cost,
           overhead_cost::DOUBLE / 100.0 AS overhead_cost
    FROM time_entries
),
flat AS (
    SELECT e0.person_id, e0.month, sum(e0.minutes)::BIGINT::DOUBLE / 60.0 AS month_hours, f.monthly_cents
    FROM e0 JOIN flat_costs f ON f.person_id = e0.person_id
    WHERE f.monthly_cents IS NOT NULL
    GROUP BY e0.person_id, e0.month, f.monthly_cents
),
te AS (
    SELECT e0.entry_id, e0.person_id,
           nullif(trim(concat_ws(' ', trim(p.first_name), trim(p.last_name))), '') AS person_name,
           coalesce(tm.team, 'Unassigned') AS team,
           e0.service_id, s.cur_deal_id AS deal_id, s.deal_name, s.client_id, s.client_name,
           s.service_type, s.billing_type_id, coalesce(s.price, 0) AS price_cents,
           e0.entry_date, e0.month, e0.minutes, e0.billable_minutes,
           e0.minutes / 60.0 AS hours, e0.billable_minutes / 60.0 AS billable_hours,
           e0.billable_minutes > 0 AS is_billable, e0.has_note, e0.approved,
           CASE WHEN fl.person_id IS NOT NULL THEN
                (fl.monthly_cents::DOUBLE / 100.0) * (e0.minutes / 60.0)
                / (CASE WHEN fl.month_hours = 0 THEN 1.0 ELSE fl.month_hours END)
                ELSE e0.cost END AS cost,
           CASE WHEN fl.person_id IS NOT NULL THEN
                (fl.monthly_cents::DOUBLE / 100.0) * (e0.minutes / 60.0)
                / (CASE WHEN fl.month_hours = 0 THEN 1.0 ELSE fl.month_hours END)
                ELSE e0.work_cost END AS work_cost,
           e0.overhead_cost,
           CASE WHEN s.billing_type_id = 2
                THEN (e0.billable_minutes * coalesce(s.price, 0))::DOUBLE / 6000.0 ELSE 0.0 END AS entry_revenue,
           e0.note, s.name AS service_name
    FROM e0
    LEFT JOIN svc s ON s.service_id = e0.service_id
    LEFT JOIN people p ON p.person_id = e0.person_id
    LEFT JOIN team_of tm ON tm.person_id = e0.person_id
    LEFT JOIN flat fl ON fl.person_id = e0.person_id AND fl.month IS NOT DISTINCT FROM e0.month
)"""

WITH_TE = f"WITH {CURRENT_DEALS_CTE},{SERVICE_CTE},{ENRICHED_CTE}"

LEDGER_MONTH_CTE = """
ledger_month AS (
    SELECT replace(date_period, '/M', '-') AS month,
           sum(coalesce(total_recognized_revenue, 0))::BIGINT::DOUBLE / 100.0 AS revenue,
           sum(coalesce(total_invoiced, 0))::BIGINT::DOUBLE / 100.0 AS invoiced,
           sum(coalesce(total_cost, 0))::BIGINT::DOUBLE / 100.0 AS cost,
           sum(coalesce(total_recognized_profit, 0))::BIGINT::DOUBLE / 100.0 AS profit
    FROM revenue_reports
    WHERE report = 'by_month' AND contains(date_period, '/M')
    GROUP BY 1
)"""

LEDGER_BUDGET_CTE = """
ledger_budget_raw AS (
    SELECT TRY_CAST(regexp_extract(record_id, 'budget-(\\d+)', 1) AS BIGINT) AS budget_id,
           replace(date_period, '/M', '-') AS month,
           sum(coalesce(total_recognized_revenue, 0))::BIGINT::DOUBLE / 100.0 AS revenue,
           sum(coalesce(total_invoiced, 0))::BIGINT::DOUBLE / 100.0 AS invoiced
    FROM revenue_reports
    WHERE report = 'by_budget' AND contains(date_period, '/M')
      AND regexp_extract(record_id, 'budget-(\\d+)', 1) <> ''
    GROUP BY 1, 2
),
ledger_budget AS (
    SELECT l.*, dc.deal_name, dc.client_id, dc.client_name
    FROM ledger_budget_raw l LEFT JOIN deal_client dc ON dc.deal_id = l.budget_id
)"""

_EFFORT = f"""{_hours('minutes')} AS hours, {_hours('billable_minutes')} AS billable_hours,
           coalesce({_fsum('work_cost')}, 0.0) AS cost"""
_EFFORT_E = _EFFORT + f", coalesce({_fsum('entry_revenue')}, 0.0) AS entry_revenue"


def _pct0(n: str, d: str) -> str:
    """n / d × 100, 0 when d is 0."""
    return f"(CASE WHEN ({d}) = 0 THEN 0.0 ELSE ({n}) / ({d}) * 100.0 END)"


def _pctn(n: str, d: str) -> str:
    """n / d × 100, null when d is 0."""
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE ({n}) / ({d}) * 100.0 END)"


def _div(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE ({n}) / ({d}) END)"


ENRICHED_ENTRIES_SQL = WITH_TE + """
SELECT entry_id, person_id, person_name, team, service_id, deal_id, deal_name, client_id, client_name,
       service_type, billing_type_id, price_cents, entry_date, month, minutes, billable_minutes, hours,
       billable_hours, is_billable, has_note, approved, cost, work_cost, overhead_cost, entry_revenue
FROM te"""

CURRENT_DEALS_SQL = f"WITH {CURRENT_DEALS_CTE}" + """
SELECT c.deal_id, c.snapshot_date, c.name, c.company_id, c.project_id, c.budget, c.deal_type_id,
       c.budget_total / 100.0 AS budget_total, c.revenue / 100.0 AS revenue, c.cost / 100.0 AS cost,
       c.invoiced / 100.0 AS invoiced, c.budgeted_time / 60.0 AS budgeted_hours,
       c.worked_time / 60.0 AS worked_hours, c.days_since_last_activity, c.delivered_on,
       CAST(c.closed_at AS DATE) AS closed_date,
       coalesce(c.budget AND c.deal_type_id = 2, false) AS is_client_budget,
       c.closed_at IS NULL AND c.delivered_on IS NULL AS is_open,
       coalesce(contains(lower(c.name), 'ongoing') OR contains(lower(c.name), 'contingent'), false) AS is_retainer,
       coalesce(contains(lower(c.name), 'pso'), false) AS is_pso,
       coalesce(lower(trim(co.name)) = 'our own agency', false) AS is_own
FROM cur c LEFT JOIN companies co ON co.company_id = c.company_id"""

SERVICE_DIMENSION_SQL = f"WITH {CURRENT_DEALS_CTE},{SERVICE_CTE}" + """
SELECT service_id, pos, name, cur_deal_id AS deal_id, deal_name, client_id, client_name, service_type,
       billing_type_id, unit_id, billable, budget_cap_enabled, coalesce(price, 0) AS price_cents,
       coalesce(revenue, 0) AS revenue_cents, coalesce(billable_time, 0) AS billable_minutes,
       worked_time AS worked_minutes, quantity, deleted_at IS NULL AS is_live,
       coalesce(contains(lower(name), 'overspend') OR contains(lower(name), 'overspent'), false) AS is_overspend_line
FROM svc"""

DOMINANT_SERVICE_TYPE_SQL = """
WITH c AS (
    SELECT s.deal_id, st.name AS service_type, count(*) AS n_services, min(s.pos) AS first_pos
    FROM services s JOIN service_types st ON st.service_type_id = s.service_type_id
    WHERE s.deal_id IS NOT NULL AND st.name IS NOT NULL AND st.name <> ''
    GROUP BY 1, 2
)
SELECT deal_id, service_type, n_services FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY n_services DESC, first_pos, service_type) AS rn FROM c
) WHERE rn = 1"""

LEDGER_BY_MONTH_SQL = f"WITH {LEDGER_MONTH_CTE} SELECT month, revenue, invoiced, cost, profit FROM ledger_month"

LEDGER_BY_BUDGET_SQL = f"WITH {CURRENT_DEALS_CTE},{LEDGER_BUDGET_CTE}" + """
SELECT budget_id, month, revenue, invoiced, deal_name, client_id, client_name FROM ledger_budget"""

LEDGER_BY_SERVICE_TYPE_SQL = """
SELECT CASE WHEN r.service_type_id IS NULL THEN '(no type)'
            WHEN st.name IS NULL THEN 'id:' || r.service_type_id::VARCHAR
            ELSE st.name END AS service_type,
       replace(r.date_period, '/M', '-') AS month,
       sum(coalesce(r.total_recognized_revenue, 0))::BIGINT::DOUBLE / 100.0 AS revenue,
       sum(coalesce(r.total_cost, 0))::BIGINT::DOUBLE / 100.0 AS cost
FROM revenue_reports r LEFT JOIN service_types st ON st.service_type_id = r.service_type_id
WHERE r.report = 'by_service_type' AND contains(r.date_period, '/M')
GROUP BY 1, 2"""

CLEAN_BOOKINGS_SQL = """
WITH newest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT d.*, row_number() OVER (
            PARTITION BY deal_id ORDER BY pos, revenue NULLS LAST, name NULLS LAST) AS rn
        FROM deals d WHERE snapshot_date = (SELECT max(snapshot_date) FROM deals)
    ) WHERE rn = 1
),
proj AS (
    SELECT project_id, company_id FROM (
        SELECT project_id, company_id, row_number() OVER (PARTITION BY project_id ORDER BY pos, deal_id) AS rn
        FROM newest WHERE project_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT b.booking_id, b.person_id, b.service_id, b.project_id, b.started_on, b.ended_on,
       coalesce(b."time", 0) / 60.0 AS booking_hours, coalesce(b.total_time, 0) / 60.0 AS total_hours,
       co.company_id AS client_id, co.name AS client_name
FROM bookings b LEFT JOIN proj p ON p.project_id = b.project_id
LEFT JOIN companies co ON co.company_id = p.company_id"""

FINANCIAL_MONTHLY_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE}" + f"""
, m AS (SELECT month, {_EFFORT} FROM te WHERE month IS NOT NULL GROUP BY month)
, j AS (SELECT m.*, coalesce(l.revenue, 0.0) AS revenue, coalesce(l.invoiced, 0.0) AS invoiced
        FROM m LEFT JOIN ledger_month l ON l.month = m.month)
SELECT month, hours, billable_hours, cost, revenue, invoiced,
       revenue - cost AS gross_margin, {_r(_pct0('revenue - cost', 'revenue'), 1)} AS gm_pct,
       invoiced - cost AS invoiced_margin, {_r(_pct0('invoiced - cost', 'invoiced'), 1)} AS invoiced_margin_pct,
       {_r(_pct0('billable_hours', 'hours'), 1)} AS util
FROM j"""

PEOPLE_SUMMARY_SQL = WITH_TE + f"""
, g AS (SELECT person_id, team, max(person_name) AS person_name, {_EFFORT}, count(*) AS entries
        FROM te WHERE person_id IS NOT NULL GROUP BY person_id, team)
SELECT person_id, person_name, team, hours, billable_hours, cost, entries,
       {_r(_pctn('billable_hours', 'hours'), 1)} AS util, {_r(_div('cost', 'hours'), 2)} AS acph,
       hours - billable_hours AS nonbillable_hours
FROM g"""

TEAM_SUMMARY_SQL = WITH_TE + f"""
, g AS (SELECT team, count(DISTINCT person_id) AS people, {_EFFORT} FROM te GROUP BY team)
SELECT team, people, hours, billable_hours, cost,
       {_r(_pctn('billable_hours', 'hours'), 1)} AS util, {_r(_div('cost', 'hours'), 2)} AS acph
FROM g"""

PEOPLE_MONTHLY_SQL = WITH_TE + f"""
, g AS (SELECT person_id, team, month, max(person_name) AS person_name, {_EFFORT_E}
        FROM te WHERE person_id IS NOT NULL AND month IS NOT NULL GROUP BY person_id, team, month)
SELECT person_id, person_name, team, month, hours, billable_hours, cost, entry_revenue,
       {_r(_pct0('billable_hours', 'hours'), 1)} AS util
FROM g"""

SERVICE_TYPE_RATES_SQL = WITH_TE + f"""
, g AS (SELECT service_type, {_EFFORT_E} FROM te WHERE service_type IS NOT NULL GROUP BY service_type)
SELECT service_type, hours, billable_hours, cost, entry_revenue AS revenue,
       {_r(_div('cost', 'hours'), 2)} AS acph, {_r(_div('entry_revenue', 'billable_hours'), 2)} AS arph,
       {_r(_div('entry_revenue', 'billable_hours'), 2)} - {_r(_div('cost', 'hours'), 2)} AS margin_per_hour
FROM g"""

CLIENT_MONTHLY_SQL = f"{WITH_TE},{LEDGER_BUDGET_CTE}" + f"""
, g AS (SELECT client_id, month, max(client_name) AS client_name, {_EFFORT_E}
        FROM te WHERE client_id IS NOT NULL AND month IS NOT NULL GROUP BY client_id, month)
, rec AS (SELECT client_id, month, {_fsum('revenue')} AS recognized
          FROM ledger_budget WHERE client_id IS NOT NULL GROUP BY client_id, month)
SELECT g.client_id, g.client_name, g.month, g.hours, g.billable_hours, g.cost, g.entry_revenue, rec.recognized,
       CASE WHEN rec.recognized > 0 THEN rec.recognized ELSE g.entry_revenue END AS revenue
FROM g LEFT JOIN rec ON rec.client_id = g.client_id AND rec.month = g.month"""

DEAL_MONTHLY_SQL = WITH_TE + """
, g AS (SELECT deal_id, month, max(deal_name) AS deal_name, sum(minutes)::BIGINT::DOUBLE / 60.0 AS hours
        FROM te WHERE deal_id IS NOT NULL AND month IS NOT NULL AND deal_name IS NOT NULL GROUP BY deal_id, month)
SELECT deal_id, deal_name, month, hours,
       min(month) OVER (PARTITION BY deal_id) AS first_month, max(month) OVER (PARTITION BY deal_id) AS last_month
FROM g"""

PERSON_SERVICE_MONTHLY_SQL = WITH_TE + f"""
, g AS (SELECT person_id, service_type, month, {_hours('minutes')} AS hours, {_hours('billable_minutes')} AS billable_hours
        FROM te WHERE person_id IS NOT NULL AND service_type IS NOT NULL AND service_type <> '' AND month IS NOT NULL
        GROUP BY 1, 2, 3)
SELECT person_id, service_type, month, hours, billable_hours, {_r('hours - billable_hours', 2)} AS nonbillable_hours
FROM g"""

BILLABILITY_ENTRIES_SQL = WITH_TE + f"""
SELECT entry_id, person_id, person_name, team, entry_date, month, {_r('hours', 2)} AS hours,
       coalesce(deal_name, '(no deal)') AS deal_name, coalesce(client_name, '(no client)') AS client_name,
       coalesce(service_type, '(no type)') AS service_type, coalesce(note, '') AS note
FROM te WHERE billable_minutes = 0 AND hours > 0"""

ENTRY_HYGIENE_SQL = WITH_TE + f"""
, g AS (SELECT count(*) AS entries, count(*) FILTER (WHERE NOT has_note) AS no_note,
               count(*) FILTER (WHERE hours = 0) AS zero_hours,
               count(*) FILTER (WHERE NOT coalesce(approved, false)) AS unapproved,
               count(*) FILTER (WHERE service_type IS NULL) AS no_type FROM te)
SELECT entries, no_note, {_r(_pct0('no_note', 'entries'), 1)} AS no_note_pct,
       zero_hours, {_r(_pct0('zero_hours', 'entries'), 1)} AS zero_hours_pct,
       unapproved, {_r(_pct0('unapproved', 'entries'), 1)} AS unapproved_pct,
       no_type, {_r(_pct0('no_type', 'entries'), 1)} AS no_type_pct
FROM g"""

HYGIENE_MONTHLY_SQL = WITH_TE + f"""
, g AS (SELECT month, count(*) AS entries, count(*) FILTER (WHERE has_note) AS with_note,
               count(*) FILTER (WHERE hours > 0) AS entries_nonzero,
               count(*) FILTER (WHERE hours > 0 AND has_note) AS with_note_nonzero
        FROM te WHERE month IS NOT NULL GROUP BY month)
SELECT month, entries, with_note, {_r(_pct0('with_note', 'entries'), 1)} AS note_pct,
       entries_nonzero, with_note_nonzero, {_r(_pct0('with_note_nonzero', 'entries_nonzero'), 1)} AS note_pct_nonzero
FROM g"""

HYGIENE_PERSON_SQL = WITH_TE + f"""
, g AS (SELECT person_id, team, max(person_name) AS person_name, count(*) AS entries,
               count(*) FILTER (WHERE NOT has_note) AS missing_notes,
               count(*) FILTER (WHERE hours = 0) AS zero_hours,
               count(*) FILTER (WHERE NOT coalesce(approved, false)) AS unapproved
        FROM te WHERE person_id IS NOT NULL GROUP BY person_id, team)
SELECT person_id, person_name, team, entries, missing_notes,
       {_r(_pct0('entries - missing_notes', 'entries'), 1)} AS note_pct, zero_hours, unapproved
FROM g"""

MISSING_SERVICE_TYPE_SQL = WITH_TE + f"""
SELECT deal_id, max(deal_name) AS deal_name, count(*) AS entries, {_r(_hours('minutes'), 1)} AS hours
FROM te WHERE service_type IS NULL AND deal_id IS NOT NULL GROUP BY deal_id"""

_CUR_DEALS = f"WITH {CURRENT_DEALS_CTE}, cd AS ({CURRENT_DEALS_SQL.split(CURRENT_DEALS_CTE, 1)[1]})"

BUDGET_AUDIT_SQL = _CUR_DEALS + """
, b AS (SELECT deal_id, name AS deal_name, company_id, is_retainer,
               coalesce(budgeted_hours, 0.0) AS bh, coalesce(budget_total, 0.0) AS bt, coalesce(worked_hours, 0.0) AS wh
        FROM cd WHERE is_client_budget AND is_open)
SELECT * FROM (
    SELECT deal_id, deal_name, company_id,
           CASE WHEN bh = 0 AND bt = 0 AND NOT is_retainer THEN 'no_budget'
                WHEN bh > 0 AND bh <= 2 AND wh > 10 THEN 'placeholder' END AS issue,
           bh AS budgeted_hours, wh AS worked_hours
    FROM b
) WHERE issue IS NOT NULL"""

STALE_BUDGETS_SQL = _CUR_DEALS + f"""
, s AS (SELECT deal_id, name AS deal_name, company_id, days_since_last_activity AS days_inactive, worked_hours,
               CASE WHEN coalesce(budgeted_hours, 0.0) = 0 THEN 0.0
                    ELSE {_r('worked_hours / budgeted_hours * 100.0', 1)} END AS burn
        FROM cd WHERE is_client_budget AND is_open AND NOT is_retainer AND NOT is_own
          AND worked_hours > 0 AND days_since_last_activity > 30)
SELECT deal_id, deal_name, company_id, days_inactive, worked_hours, burn,
       CASE WHEN burn > 90 AND days_inactive > 60 THEN 'critical'
            WHEN burn > 70 OR days_inactive > 90 THEN 'warning' ELSE 'info' END AS severity
FROM s"""

_LIVE_OPEN_SERVICES = f"""WITH {CURRENT_DEALS_CTE},{SERVICE_CTE}, cd AS ({CURRENT_DEALS_SQL.split(CURRENT_DEALS_CTE, 1)[1]}),
ls AS (SELECT * FROM svc WHERE deleted_at IS NULL
       AND cur_deal_id IN (SELECT deal_id FROM cd WHERE is_client_budget AND is_open))"""

WRONG_UNIT_SERVICES_SQL = _LIVE_OPEN_SERVICES + """
SELECT service_id, name AS service_name, cur_deal_id AS deal_id, deal_name, coalesce(price, 0) AS price_cents
FROM ls WHERE billing_type_id = 2 AND unit_id = 2"""

WRONG_BILLING_SERVICES_SQL = _LIVE_OPEN_SERVICES + """
SELECT service_id, name AS service_name, cur_deal_id AS deal_id, deal_name,
       CASE WHEN billing_type_id = 1 THEN 'fixed' WHEN billing_type_id = 2 THEN 'T&M' ELSE 'unknown' END AS billing
FROM ls
WHERE NOT coalesce(billing_type_id = 3, false)
  AND (contains(lower(name), 'overspend') OR contains(lower(name), 'overspent') OR contains(lower(name), 'over spend')
       OR contains(lower(name), 'out of scope') OR contains(lower(name), 'out-of-scope') OR contains(lower(name), 'oos'))"""

CLOSED_WITH_ACTIVITY_SQL = f"{WITH_TE}, cd AS ({CURRENT_DEALS_SQL.split(CURRENT_DEALS_CTE, 1)[1]})" + f"""
SELECT te.deal_id, max(cd.name) AS deal_name, max(cd.closed_date) AS closed_date,
       {_r(_hours('te.minutes'), 1)} AS hours, count(*) AS entries,
       {_r(f"coalesce({_fsum('te.entry_revenue')}, 0.0)", 0)} AS revenue, max(te.entry_date) AS last_date
FROM te JOIN cd ON cd.deal_id = te.deal_id
WHERE cd.is_client_budget AND cd.closed_date IS NOT NULL AND te.entry_date > cd.closed_date
GROUP BY te.deal_id"""

CLIENT_REPORT_SQL = f"{WITH_TE}, cd AS ({CURRENT_DEALS_SQL.split(CURRENT_DEALS_CTE, 1)[1]})" + f"""
, eff AS (SELECT client_id, max(client_name) AS client_name, {_EFFORT}, count(DISTINCT person_id) AS people
          FROM te WHERE client_id IS NOT NULL GROUP BY client_id)
, bud AS (SELECT company_id AS client_id, {_fsum('revenue')} AS rev, {_fsum('cost')} AS dcost, count(*) AS deals,
                 {_fsum('budgeted_hours')} AS bh, {_fsum('worked_hours')} AS wh,
                 count(*) FILTER (WHERE coalesce({_div('worked_hours', 'budgeted_hours')} > 0.7, false)
                                     OR coalesce({_div('cost', 'budget_total')} > 0.7, false)) AS burning
          FROM cd WHERE is_client_budget GROUP BY company_id)
, j AS (SELECT eff.*, coalesce(bud.rev, 0.0) AS revenue, coalesce(bud.dcost, 0.0) AS deal_cost,
               coalesce(bud.deals, 0) AS deals, coalesce(bud.bh, 0.0) AS budgeted_hours,
               coalesce(bud.wh, 0.0) AS worked_hours, coalesce(bud.burning, 0) AS burning
        FROM eff LEFT JOIN bud ON bud.client_id = eff.client_id)
SELECT client_id, client_name, hours, billable_hours, cost, people, revenue, deal_cost, deals, budgeted_hours,
       worked_hours, revenue - cost AS gross_margin, {_r(_pctn('revenue - cost', 'revenue'), 1)} AS gm_pct,
       {_r(_div('cost', 'hours'), 2)} AS acph, {_r(_div('revenue', 'billable_hours'), 2)} AS arph, burning
FROM j"""

RATE_CARD_ACTIONS_SQL = f"WITH {CURRENT_DEALS_CTE},{SERVICE_CTE}" + f"""
, r AS (SELECT price / 100.0 AS price, worked_time
        FROM svc WHERE coalesce(billable, false) AND billing_type_id = 2
          AND NOT coalesce(contains(lower(deal_name), 'pso'), false)
          AND worked_time > 0 AND price / 100.0 > 0 AND price / 100.0 < 125)
, g AS (SELECT price, count(*) AS services, sum(worked_time)::BIGINT::DOUBLE / 60.0 AS hours FROM r GROUP BY price)
SELECT {_r('price', 0)} AS price, services, {_r('hours', 0)} AS hours, {_r('(125 - price) * hours', 0)} AS uplift
FROM g"""

FILTER_DOMAINS_SQL = WITH_TE + """
SELECT DISTINCT 'team' AS kind, team AS value FROM te
UNION ALL
SELECT 'latest_month' AS kind, max(month) AS value FROM te HAVING max(month) IS NOT NULL"""

STREAMING_MONTHLY_EFFORT_SQL = """
SELECT strftime(entry_date, '%Y-%m') AS month, count(*) AS entries,
       sum(coalesce("time", 0))::BIGINT::DOUBLE / 60.0 AS hours,
       sum(coalesce(billable_time, 0))::BIGINT::DOUBLE / 60.0 AS billable_hours,
       sum(work_cost)::BIGINT::DOUBLE / 100.0 AS work_cost
FROM time_entries GROUP BY 1"""


TABLE_VALIDATION_SQL = """
SELECT 'time_entries' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT entry_id) AS duplicate_ids,
       count(*) FILTER (WHERE coalesce("time" < 0, false) OR coalesce(billable_time < 0, false)) AS negative_times,
       count(*) = 0 AS is_empty FROM time_entries
UNION ALL
SELECT 'services', count(*), count(*) - count(DISTINCT service_id),
       count(*) FILTER (WHERE coalesce(billable_time < 0, false) OR coalesce(worked_time < 0, false)), count(*) = 0
FROM services
UNION ALL
SELECT 'deals', count(*), count(*) - count(DISTINCT deal_id),
       count(*) FILTER (WHERE coalesce(budgeted_time < 0, false) OR coalesce(worked_time < 0, false)), count(*) = 0
FROM deals WHERE snapshot_date = (SELECT max(snapshot_date) FROM deals)
UNION ALL
SELECT 'bookings', count(*), count(*) - count(DISTINCT booking_id),
       count(*) FILTER (WHERE coalesce("time" < 0, false) OR coalesce(total_time < 0, false)), count(*) = 0
FROM bookings
UNION ALL
SELECT 'people', count(*), count(*) - count(DISTINCT person_id), 0, count(*) = 0 FROM people
UNION ALL
SELECT 'teams', count(*), count(*) - count(DISTINCT team_id), 0, count(*) = 0 FROM teams
UNION ALL
SELECT 'companies', count(*), count(*) - count(DISTINCT company_id), 0, count(*) = 0 FROM companies
UNION ALL
SELECT 'revenue_reports', count(*), count(*) - count(DISTINCT record_id), 0, count(*) = 0 FROM revenue_reports"""

V_MONTHLY_FINANCIAL_SQL = WITH_TE + f"""
SELECT month, {_r(_hours('minutes'), 1)} AS total_hours, {_r(_hours('billable_minutes'), 1)} AS billable_hours,
       {_r(_fsum('work_cost'), 2)} AS staff_cost,
       {_r(_pctn(_hours('billable_minutes'), _hours('minutes')), 1)} AS util_pct
FROM te GROUP BY month"""

V_HYGIENE_SQL = WITH_TE + f"""
SELECT person_name, team, month, count(*) AS total_entries, count(*) FILTER (WHERE has_note) AS with_note,
       count(*) FILTER (WHERE NOT has_note) AS missing_notes, count(*) FILTER (WHERE minutes = 0) AS zero_hours,
       {_r(_pctn('count(*) FILTER (WHERE has_note)', 'count(*)'), 1)} AS note_pct
FROM te GROUP BY person_name, team, month"""

V_CLIENT_PROFITABILITY_SQL = WITH_TE + f"""
, g AS (SELECT client_name, {_hours('minutes')} AS h, {_hours('billable_minutes')} AS b,
               {_fsum('work_cost')} AS c, {_fsum('entry_revenue')} AS e
        FROM te WHERE client_name IS NOT NULL GROUP BY client_name)
SELECT client_name, {_r('h', 1)} AS total_hours, {_r('b', 1)} AS billable_hours, {_r('c', 2)} AS staff_cost,
       {_r('e', 2)} AS revenue, {_r('e - c', 2)} AS gross_margin, {_r(_pctn('e - c', 'e'), 1)} AS margin_pct,
       {_r(_div('c', 'h'), 2)} AS acph, {_r(_div('e', 'b'), 2)} AS arph
FROM g"""


_CD_BODY = CURRENT_DEALS_SQL.split(CURRENT_DEALS_CTE, 1)[1]

# Prepaid balances: row-2 headers from column 3 (not a four-digit year), the balance on the first
# 'Remaining' row among rows 3-6, matched to the longest contained company name.
PREPAID_CTE = """
pp_cells AS (
    SELECT DISTINCT ON (row, col) row, col, text, number FROM plan_cells
    WHERE file = 'prepaid_balances.xlsx' AND sheet = '2030'
),
pp_headers AS (
    SELECT col, text AS header FROM pp_cells
    WHERE row = 2 AND col >= 3 AND regexp_matches(text, '[^\\s\\pZ\\x{0B}\\x{85}]')
      AND NOT regexp_matches(trim(text), '^\\d{4}$')
),
pp_row AS (SELECT min(row) AS r FROM pp_cells WHERE col = 2 AND row BETWEEN 3 AND 6 AND trim(text) = 'Remaining'),
pp_bal AS (
    SELECT h.col, h.header, coalesce(c.number, 0.0) AS remaining
    FROM pp_headers h LEFT JOIN pp_cells c ON c.col = h.col AND c.row = (SELECT r FROM pp_row)
),
pp_match AS (
    SELECT col, remaining, company_id, company_name FROM (
        SELECT b.col, b.remaining, co.company_id, co.name AS company_name,
               row_number() OVER (PARTITION BY b.col ORDER BY length(lower(trim(co.name))) DESC, co.company_id) AS rn
        FROM pp_bal b JOIN companies co
          ON lower(trim(co.name)) <> '' AND contains(lower(b.header), lower(trim(co.name)))
    ) WHERE rn = 1
),
prepaid AS (
    SELECT company_id, max(company_name) AS company_name, sum(remaining) AS remaining
    FROM pp_match GROUP BY company_id
)"""

PREPAID_BALANCES_SQL = f"WITH {PREPAID_CTE} SELECT company_id, company_name, remaining FROM prepaid"

DOMINANT_CTE = """
dom AS (
    SELECT deal_id, service_type FROM (
        SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY n DESC, first_pos, service_type) AS rn FROM (
            SELECT s.deal_id, st.name AS service_type, count(*) AS n, min(s.pos) AS first_pos
            FROM services s JOIN service_types st ON st.service_type_id = s.service_type_id
            WHERE s.deal_id IS NOT NULL AND st.name IS NOT NULL AND st.name <> ''
            GROUP BY 1, 2)
    ) WHERE rn = 1
)"""

OVERBUDGET_CTE = f"""
cd AS ({_CD_BODY}),
{PREPAID_CTE},
{DOMINANT_CTE},
ob AS (
    SELECT cd.deal_id, cd.name AS deal_name, cd.company_id, cd.budgeted_hours, cd.worked_hours, cd.budget_total,
           cd.cost, cd.revenue,
           {_div('cd.worked_hours', 'cd.budgeted_hours')} * 100.0 AS hb,
           {_div('cd.cost', 'cd.budget_total')} * 100.0 AS cb,
           coalesce(dom.service_type, '(no type)') AS service_type,
           cd.company_id IN (SELECT company_id FROM prepaid) AS is_contingent,
           cd.is_open, cd.is_pso, cd.delivered_on
    FROM cd LEFT JOIN dom ON dom.deal_id = cd.deal_id
    WHERE cd.is_client_budget AND (cd.budgeted_hours > 0 OR cd.budget_total > 0)
),
obf AS (
    SELECT *, {_r('hb', 1)} AS hours_burn, {_r('cb', 1)} AS cost_burn,
           CASE WHEN coalesce(hb > 100, false) OR coalesce(cb > 100, false) THEN 'RED'
                WHEN coalesce(hb > 70, false) OR coalesce(cb > 70, false) THEN 'AMBER' ELSE 'GREEN' END AS flag,
           CASE WHEN cost - budget_total IS NOT NULL THEN {_r('greatest(cost - budget_total, 0.0)', 0)} END
               AS overspend_cost,
           CASE WHEN worked_hours - budgeted_hours IS NOT NULL
                THEN {_r('greatest(worked_hours - budgeted_hours, 0.0)', 1)} END AS overspend_hours
    FROM ob
)"""

OVERBUDGET_SQL = f"WITH {CURRENT_DEALS_CTE},{OVERBUDGET_CTE}" + """
SELECT deal_id, deal_name, company_id, budgeted_hours, worked_hours, budget_total, cost, revenue, hours_burn,
       cost_burn, flag, overspend_cost, overspend_hours, service_type, coalesce(is_contingent, false) AS is_contingent,
       is_open, is_pso
FROM obf"""

FLAG_DISTRIBUTION_SQL = f"WITH {CURRENT_DEALS_CTE},{OVERBUDGET_CTE}" + """
SELECT f.flag, count(obf.deal_id) AS budgets
FROM (VALUES ('GREEN'), ('AMBER'), ('RED')) f(flag) LEFT JOIN obf ON obf.flag = f.flag
GROUP BY f.flag"""

WORST_OVERRUNS_SQL = f"WITH {CURRENT_DEALS_CTE},{OVERBUDGET_CTE}" + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY hb DESC NULLS LAST, deal_id)::INTEGER AS rank, deal_id, deal_name,
           hours_burn, cost_burn, overspend_hours, overspend_cost
    FROM obf WHERE flag = 'RED'
) WHERE rank <= 15"""

SERVICE_TYPE_OVERBUDGET_SQL = f"WITH {CURRENT_DEALS_CTE},{OVERBUDGET_CTE}" + f"""
, g AS (SELECT service_type, count(*) AS deals, count(*) FILTER (WHERE flag = 'RED') AS red,
               count(*) FILTER (WHERE flag = 'AMBER') AS amber,
               coalesce({_fsum('overspend_cost')}, 0.0) AS overspend_cost,
               coalesce({_fsum('overspend_hours')}, 0.0) AS overspend_hours,
               {_fsum('hours_burn')} / count(hours_burn) AS mean_hours_burn,
               coalesce({_fsum('revenue')}, 0.0) AS revenue
        FROM obf WHERE NOT coalesce(is_contingent, false) AND budgeted_hours > 2 GROUP BY service_type)
SELECT *, {_r('red / deals * 100.0', 1)} AS pct_red, {_r('(red + amber) / deals * 100.0', 1)} AS pct_red_amber FROM g"""

NEAR_BUDGET_ALERTS_SQL = f"WITH {CURRENT_DEALS_CTE},{OVERBUDGET_CTE}" + """
, q AS (SELECT * FROM obf WHERE delivered_on IS NULL AND NOT is_pso AND budgeted_hours > 2 AND worked_hours > 0
        AND hb >= 85 AND hb < 95)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY hb DESC, deal_id)::INTEGER AS rank, deal_id, deal_name, hours_burn,
           budgeted_hours, worked_hours, greatest((SELECT count(*) FROM q) - 15, 0) AS rest
    FROM q
) WHERE rank <= 15"""

MISSING_OVERSPEND_SQL = f"WITH {CURRENT_DEALS_CTE},{SERVICE_CTE}, cd AS ({_CD_BODY})" + """
, f AS (SELECT cur_deal_id AS deal_id,
               count(*) FILTER (WHERE deleted_at IS NULL) AS live_services,
               bool_or(coalesce(contains(lower(name), 'overspend') OR contains(lower(name), 'overspent'), false)) AS has_ovs,
               bool_or(coalesce(contains(lower(name), 'overspend') OR contains(lower(name), 'overspent'), false)
                       AND billing_type_id = 3) AS has_nb_ovs,
               bool_or(coalesce(billable, false) AND billing_type_id = 2) AS has_tm
        FROM svc WHERE cur_deal_id IS NOT NULL GROUP BY 1)
SELECT cd.deal_id, cd.name AS deal_name, cd.company_id,
       CASE WHEN f.has_ovs THEN 'overspend_billable' ELSE 'missing' END AS issue, f.live_services
FROM cd JOIN f ON f.deal_id = cd.deal_id
WHERE cd.is_client_budget AND cd.is_open AND NOT cd.is_pso AND NOT cd.is_retainer AND NOT cd.is_own
  AND f.has_tm AND NOT coalesce(f.has_nb_ovs, false)"""

FINANCIAL_TOTALS_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE}, cd AS ({_CD_BODY})" + f"""
, fm AS (SELECT m.month, m.hours, m.billable_hours, m.cost, coalesce(l.revenue, 0.0) AS revenue
         FROM (SELECT month, {_EFFORT} FROM te WHERE month IS NOT NULL GROUP BY month) m
         LEFT JOIN ledger_month l ON l.month = m.month)
, t AS (SELECT coalesce({_fsum('revenue')}, 0.0) AS all_revenue, coalesce({_fsum('cost')}, 0.0) AS all_cost,
               coalesce({_fsum("CASE WHEN month LIKE '2030-%' THEN revenue END")}, 0.0) AS year_revenue,
               coalesce({_fsum("CASE WHEN month LIKE '2030-%' THEN cost END")}, 0.0) AS year_cost,
               coalesce({_fsum("CASE WHEN month LIKE '2030-%' THEN hours END")}, 0.0) AS year_hours,
               coalesce({_fsum("CASE WHEN month LIKE '2030-%' THEN billable_hours END")}, 0.0) AS year_billable_hours
        FROM fm)
, b AS (SELECT count(*) AS budgets, count(*) FILTER (WHERE delivered_on IS NOT NULL) AS budgets_delivered
        FROM cd WHERE is_client_budget)
SELECT all_revenue, all_cost, all_revenue - all_cost AS all_margin,
       {_r(_pct0('all_revenue - all_cost', 'all_revenue'), 1)} AS all_margin_pct,
       year_revenue, year_cost, year_revenue - year_cost AS year_margin, year_hours, year_billable_hours,
       {_r(_pct0('year_billable_hours', 'year_hours'), 1)} AS year_util,
       budgets, budgets_delivered, budgets - budgets_delivered AS budgets_undelivered
FROM t, b"""

DEALS_SUMMARY_SQL = f"{WITH_TE},{LEDGER_BUDGET_CTE}" + f"""
, g AS (SELECT deal_id, service_type, max(deal_name) AS deal_name, {_EFFORT_E}, sum(billable_minutes) AS bm
        FROM te WHERE deal_name IS NOT NULL AND service_type IS NOT NULL GROUP BY deal_id, service_type)
, d AS (SELECT deal_id, sum(bm) AS dbm, count(*) AS types FROM g GROUP BY deal_id)
, l AS (SELECT budget_id AS deal_id, {_fsum('revenue')} AS drev, {_fsum('invoiced')} AS dinv
        FROM ledger_budget GROUP BY budget_id)
, j AS (SELECT g.*, CASE WHEN d.dbm = 0 THEN 1.0 / d.types ELSE g.bm / d.dbm END AS share,
               coalesce(l.drev, 0.0) AS drev, coalesce(l.dinv, 0.0) AS dinv
        FROM g JOIN d ON d.deal_id = g.deal_id LEFT JOIN l ON l.deal_id = g.deal_id)
SELECT deal_id, deal_name, service_type, hours, billable_hours, cost, entry_revenue,
       {_r('drev * share', 2)} AS revenue_share, {_r('dinv * share', 2)} AS invoiced_share,
       CASE WHEN {_r('drev * share', 2)} > 0 THEN {_r('drev * share', 2)} ELSE entry_revenue END AS revenue
FROM j"""

PERSON_REVENUE_SQL = f"{WITH_TE},{LEDGER_BUDGET_CTE},{LEDGER_MONTH_CTE}" + f"""
, pm AS (SELECT person_id, team, month, {_EFFORT_E}
         FROM te WHERE person_id IS NOT NULL AND month IS NOT NULL GROUP BY person_id, team, month)
, pdm AS (SELECT deal_id, month, person_id, sum(billable_minutes) AS bm FROM te
          WHERE deal_id IS NOT NULL AND person_id IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3)
, dm AS (SELECT deal_id, month, sum(bm) AS dbm FROM pdm GROUP BY 1, 2)
, al AS (SELECT pdm.person_id, pdm.month, {_fsum('l.revenue * (pdm.bm / dm.dbm)')} AS allocated
         FROM pdm JOIN dm ON dm.deal_id = pdm.deal_id AND dm.month = pdm.month AND dm.dbm <> 0
         JOIN ledger_budget l ON l.budget_id = pdm.deal_id AND l.month = pdm.month
         GROUP BY 1, 2)
, fm AS (SELECT m.month, coalesce(l.revenue, 0.0) AS revenue
         FROM (SELECT DISTINCT month FROM te WHERE month IS NOT NULL) m LEFT JOIN ledger_month l ON l.month = m.month)
, r AS (SELECT pm.*, coalesce(al.allocated, 0.0) AS allocated,
               CASE WHEN coalesce(al.allocated, 0.0) > 0 THEN al.allocated ELSE pm.entry_revenue END AS revenue_allocated
        FROM pm LEFT JOIN al ON al.person_id = pm.person_id AND al.month = pm.month)
, mt AS (SELECT month, {_fsum('revenue_allocated')} AS alloc_total, {_fsum('hours')} AS month_hours FROM r GROUP BY month)
SELECT r.person_id, r.team, r.month, r.hours, r.billable_hours, r.entry_revenue, r.allocated, r.revenue_allocated,
       CASE WHEN abs(coalesce(fm.revenue, 0.0) - mt.alloc_total) > 1 AND mt.month_hours > 0
            THEN r.revenue_allocated + (coalesce(fm.revenue, 0.0) - mt.alloc_total) * r.hours / mt.month_hours
            ELSE r.revenue_allocated END AS revenue
FROM r JOIN mt ON mt.month = r.month LEFT JOIN fm ON fm.month = r.month"""

SERVICE_TYPE_MONTHLY_SQL = f"{WITH_TE},{LEDGER_BUDGET_CTE},{DOMINANT_CTE}" + f"""
, g AS (SELECT service_type, month, {_EFFORT_E} FROM te
        WHERE service_type IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2)
, lt AS (SELECT CASE WHEN r.service_type_id IS NULL THEN '(no type)'
                     WHEN st.name IS NULL THEN 'id:' || r.service_type_id::VARCHAR ELSE st.name END AS service_type,
                replace(r.date_period, '/M', '-') AS month,
                sum(coalesce(r.total_recognized_revenue, 0))::BIGINT::DOUBLE / 100.0 AS revenue
         FROM revenue_reports r LEFT JOIN service_types st ON st.service_type_id = r.service_type_id
         WHERE r.report = 'by_service_type' AND contains(r.date_period, '/M') GROUP BY 1, 2)
, lb AS (SELECT dom.service_type, l.month, {_fsum('l.revenue')} AS revenue
         FROM ledger_budget l JOIN dom ON dom.deal_id = l.budget_id GROUP BY 1, 2)
, j AS (SELECT g.*, CASE WHEN (SELECT count(*) FROM lt) > 0 THEN lt.revenue ELSE lb.revenue END AS ledger_revenue
        FROM g LEFT JOIN lt ON lt.service_type = g.service_type AND lt.month = g.month
        LEFT JOIN lb ON lb.service_type = g.service_type AND lb.month = g.month)
SELECT service_type, month, hours, billable_hours, cost, entry_revenue, ledger_revenue,
       CASE WHEN ledger_revenue > 0 THEN ledger_revenue ELSE entry_revenue END AS revenue
FROM j"""

YOY_MONTHLY_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE}" + f"""
, fm AS (SELECT m.month, m.cost, coalesce(l.revenue, 0.0) AS revenue
         FROM (SELECT month, {_EFFORT} FROM te WHERE month IS NOT NULL GROUP BY month) m
         LEFT JOIN ledger_month l ON l.month = m.month)
SELECT CAST(substr(month, 6, 2) AS INTEGER) AS month_no,
       max(revenue) FILTER (WHERE month LIKE '2030-%') AS revenue_cur,
       max(cost) FILTER (WHERE month LIKE '2030-%') AS cost_cur,
       max(revenue) FILTER (WHERE month LIKE '2029-%') AS revenue_prev,
       max(cost) FILTER (WHERE month LIKE '2029-%') AS cost_prev
FROM fm WHERE month LIKE '2030-%' OR month LIKE '2029-%' GROUP BY 1"""

V_DEAL_BUDGET_SQL = f"WITH {CURRENT_DEALS_CTE}, cd AS ({_CD_BODY})" + f"""
SELECT cd.deal_id, cd.name AS deal_name, co.name AS client_name, cd.worked_hours, cd.budgeted_hours, cd.cost,
       cd.budget_total, cd.revenue,
       {_r(_div('cd.worked_hours', 'cd.budgeted_hours') + ' * 100.0', 1)} AS hours_burn_pct,
       {_r(_div('cd.cost', 'cd.budget_total') + ' * 100.0', 1)} AS cost_burn_pct,
       CASE WHEN coalesce({_div('cd.worked_hours', 'cd.budgeted_hours')} > 1, false)
              OR coalesce({_div('cd.cost', 'cd.budget_total')} > 1, false) THEN 'RED'
            WHEN coalesce({_div('cd.worked_hours', 'cd.budgeted_hours')} > 0.7, false)
              OR coalesce({_div('cd.cost', 'cd.budget_total')} > 0.7, false) THEN 'AMBER' ELSE 'GREEN' END AS flag
FROM cd LEFT JOIN companies co ON co.company_id = cd.company_id
WHERE cd.is_client_budget AND (cd.budgeted_hours > 0 OR cd.budget_total > 0)"""


def _fm_cte() -> str:
    """The monthly finance mart as a CTE named fm (requires WITH_TE and LEDGER_MONTH_CTE)."""
    return f"""
fm AS (
    SELECT m.month, m.hours, m.billable_hours, m.cost, coalesce(l.revenue, 0.0) AS revenue,
           coalesce(l.invoiced, 0.0) AS invoiced,
           {_r(_pct0('m.billable_hours', 'm.hours'), 1)} AS util
    FROM (SELECT month, {_EFFORT} FROM te WHERE month IS NOT NULL GROUP BY month) m
    LEFT JOIN ledger_month l ON l.month = m.month
)"""


CLIENT_PERIOD_SQL = f"{WITH_TE},{LEDGER_BUDGET_CTE}" + f"""
, g AS (SELECT client_id, month, max(client_name) AS client_name, {_EFFORT_E}
        FROM te WHERE client_id IS NOT NULL AND month IS NOT NULL GROUP BY client_id, month)
, rec AS (SELECT client_id, month, {_fsum('revenue')} AS recognized
          FROM ledger_budget WHERE client_id IS NOT NULL GROUP BY client_id, month)
, cm AS (SELECT g.*, CASE WHEN rec.recognized > 0 THEN rec.recognized ELSE g.entry_revenue END AS revenue
         FROM g LEFT JOIN rec ON rec.client_id = g.client_id AND rec.month = g.month)
, p AS (SELECT client_id, max(client_name) AS client_name, coalesce({_fsum('hours')}, 0.0) AS h,
               coalesce({_fsum('billable_hours')}, 0.0) AS b, coalesce({_fsum('cost')}, 0.0) AS c,
               coalesce({_fsum('revenue')}, 0.0) AS r
        FROM cm WHERE month BETWEEN '2030-01' AND '2030-09'
          AND NOT (lower(trim(client_name)) IS NULL OR lower(trim(client_name)) IN ('', 'our own agency', 'holding account'))
        GROUP BY client_id)
, q AS (SELECT *, CASE WHEN r > 0 THEN (r - c) / r * 100.0 WHEN c > 0 THEN -100.0 END AS gm_pct FROM p)
SELECT client_id, client_name, h AS hours, b AS billable_hours, c AS cost, r AS revenue,
       {_div('c', 'h')} AS acph, {_div('r', 'b')} AS arph, {_div('b', 'h')} * 100.0 AS util, {_div('r', 'h')} AS eff,
       r - c AS gm, gm_pct, {_div('b', 'h')} * 100.0 AS billable_share,
       coalesce(gm_pct < 0, false) AS is_losing, coalesce(gm_pct >= 0 AND gm_pct < 40, false) AS is_below_target
FROM q"""

MARGIN_BRIDGE_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + """
, x AS (SELECT month, revenue - cost AS gm, billable_hours AS b, cost AS c,
               CASE WHEN billable_hours = 0 THEN 0.0 ELSE revenue / billable_hours END AS arph FROM fm)
, y AS (SELECT *, lag(month) OVER w AS prev_month, lag(gm) OVER w AS gm0, lag(b) OVER w AS b0,
               lag(c) OVER w AS c0, lag(arph) OVER w AS arph0
        FROM x WINDOW w AS (ORDER BY month))
SELECT month, prev_month, gm - gm0 AS delta_gm, (b - b0) * arph0 AS volume, b0 * (arph - arph0) AS rate,
       c0 - c AS cost_effect, (gm - gm0) - (b - b0) * arph0 - b0 * (arph - arph0) - (c0 - c) AS residual
FROM y WHERE prev_month IS NOT NULL"""

YOY_TO_DATE_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + f"""
, t AS (SELECT coalesce({_fsum("CASE WHEN month BETWEEN '2030-01' AND '2030-09' THEN cost END")}, 0.0) AS cost_ytd,
               coalesce({_fsum("CASE WHEN month BETWEEN '2030-01' AND '2030-09' THEN hours END")}, 0.0) AS hours_ytd,
               coalesce({_fsum("CASE WHEN month BETWEEN '2029-01' AND '2029-09' THEN cost END")}, 0.0) AS prior_cost_ytd,
               coalesce({_fsum("CASE WHEN month BETWEEN '2029-01' AND '2029-09' THEN hours END")}, 0.0) AS prior_hours_ytd
        FROM fm)
SELECT *, {_div('cost_ytd - prior_cost_ytd', 'prior_cost_ytd')} * 100.0 AS cost_change_pct,
       {_div('hours_ytd - prior_hours_ytd', 'prior_hours_ytd')} * 100.0 AS hours_change_pct
FROM t"""

SCENARIO_DEFAULTS_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + f"""
, t AS (SELECT coalesce({_fsum('hours')}, 0.0) AS h, coalesce({_fsum('billable_hours')}, 0.0) AS b,
               coalesce({_fsum('revenue')}, 0.0) AS r, count(*) AS n
        FROM fm WHERE month >= '2030-01' AND month < '2030-09')
SELECT {_r('CASE WHEN h = 0 THEN 57.0 ELSE b / h * 100.0 END', 0)} AS util,
       {_r('CASE WHEN b = 0 THEN 112.0 ELSE r / b END', 0)} AS arph,
       {_r('CASE WHEN n = 0 THEN 0.0 ELSE h / n END', 0)} AS hours
FROM t"""

PNL_FORECAST_SQL = """
WITH p AS (SELECT scenario, line, month_no, max(amount) AS amount FROM pnl_entries WHERE year = 2030 GROUP BY 1, 2, 3),
closed AS (SELECT month_no FROM p WHERE scenario = 'actual' AND line = 'turnover' AND amount IS NOT NULL),
n AS (SELECT (min(m) - 1)::INTEGER AS n FROM range(1, 14) t(m) WHERE m NOT IN (SELECT month_no FROM closed)),
w AS (SELECT line, month_no, max(amount) FILTER (WHERE scenario = 'actual') AS a,
             max(amount) FILTER (WHERE scenario = 'budget') AS b FROM p GROUP BY 1, 2),
sc AS (SELECT line,
              CASE WHEN sum(b) FILTER (WHERE month_no <= (SELECT n FROM n) AND a IS NOT NULL AND b IS NOT NULL) IS NULL
                     OR sum(b) FILTER (WHERE month_no <= (SELECT n FROM n) AND a IS NOT NULL AND b IS NOT NULL) = 0
                   THEN 1.0
                   ELSE sum(a) FILTER (WHERE month_no <= (SELECT n FROM n) AND a IS NOT NULL AND b IS NOT NULL)
                        / sum(b) FILTER (WHERE month_no <= (SELECT n FROM n) AND a IS NOT NULL AND b IS NOT NULL) END AS scale
       FROM w GROUP BY line)
SELECT sc.line, m.m::INTEGER AS month_no,
       CASE WHEN m.m <= (SELECT n FROM n) AND w.a IS NOT NULL THEN w.a ELSE coalesce(w.b * sc.scale, 0.0) END AS amount,
       m.m <= (SELECT n FROM n) AND w.a IS NOT NULL AS is_actual, sc.scale, (SELECT n FROM n) AS n_closed
FROM sc CROSS JOIN range(1, 13) m(m) LEFT JOIN w ON w.line = sc.line AND w.month_no = m.m"""

V_PERSON_UTILISATION_SQL = WITH_TE + f"""
SELECT person_name, team, month, {_r(_hours('minutes'), 1)} AS total_hours,
       {_r(_hours('billable_minutes'), 1)} AS billable_hours,
       {_r(_pctn(_hours('billable_minutes'), _hours('minutes')), 1)} AS utilisation_pct,
       {_r(_fsum('work_cost'), 2)} AS staff_cost,
       {_r(_div(_fsum('work_cost'), _hours('minutes')), 2)} AS avg_cost_per_hour
FROM te GROUP BY person_name, team, month"""

V_SERVICE_TYPE_METRICS_SQL = WITH_TE + f"""
, g AS (SELECT service_type, {_hours('minutes')} AS h, {_hours('billable_minutes')} AS b,
               {_fsum('work_cost')} AS c, {_fsum('entry_revenue')} AS e
        FROM te GROUP BY service_type)
SELECT service_type, {_r('h', 1)} AS total_hours, {_r('b', 1)} AS billable_hours, {_r('c', 2)} AS staff_cost,
       {_r('e', 2)} AS revenue, {_r(_div('c', 'h'), 2)} AS acph, {_r(_div('e', 'b'), 2)} AS arph,
       {_r(_div('e', 'b') + ' - ' + _div('c', 'h'), 2)} AS margin_per_hour
FROM g"""

PERSON_SCORECARD_SQL = WITH_TE + f"""
, g AS (SELECT person_id, team, month, count(*) FILTER (WHERE hours > 0) AS entries_nonzero,
               count(*) FILTER (WHERE hours > 0 AND has_note) AS with_note,
               {_hours('minutes')} AS hours, {_hours('billable_minutes')} AS billable_hours
        FROM te WHERE person_id IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3)
, s AS (SELECT *, {_r(_pct0('with_note', 'entries_nonzero'), 1)} AS note_pct,
               {_r(_pct0('billable_hours', 'hours'), 1)} AS util FROM g)
SELECT person_id, team, month, entries_nonzero, with_note, note_pct, hours, billable_hours, util,
       (sum(floor(note_pct * 1000000.0 + 0.5)::BIGINT) OVER (PARTITION BY person_id))::DOUBLE / 1000000.0
           / count(*) OVER (PARTITION BY person_id) AS mean_note_pct
FROM s"""

OVERSPEND_ENTRIES_SQL = WITH_TE + f"""
, r AS (SELECT * FROM te WHERE billing_type_id = 3
        AND (contains(lower(service_name), 'overspend') OR contains(lower(service_name), 'overrun')
             OR contains(lower(service_name), 'over budget') OR contains(lower(service_name), 'extra')))
, d AS (SELECT deal_id, max(deal_name) AS deal_name, count(*) AS entries, {_hours('minutes')} AS hours,
               coalesce({_fsum('work_cost')}, 0.0) AS cost
        FROM r WHERE deal_id IS NOT NULL GROUP BY deal_id)
SELECT 'total' AS scope, NULL::INTEGER AS rank, NULL::BIGINT AS deal_id, NULL::VARCHAR AS deal_name,
       count(*) AS entries, {_hours('minutes')} AS hours, coalesce({_fsum('work_cost')}, 0.0) AS cost
FROM r
UNION ALL
SELECT * FROM (
    SELECT 'deal' AS scope, row_number() OVER (ORDER BY hours DESC, deal_id)::INTEGER AS rank, deal_id, deal_name,
           entries, hours, cost FROM d
) WHERE rank <= 10"""


TIME_SINKS_SQL = f"""
WITH cp AS ({CLIENT_PERIOD_SQL}),
r AS (SELECT * FROM cp WHERE hours > 0),
p AS (SELECT {_div(_fsum('revenue'), _fsum('hours'))} AS pooled FROM r)
SELECT client_id, client_name, hours, eff, (SELECT pooled FROM p) AS pooled_eff
FROM r WHERE eff < (SELECT pooled FROM p)"""

CLIENT_DEAL_HEALTH_SQL = f"""
WITH cp AS ({CLIENT_PERIOD_SQL}),
ob AS ({OVERBUDGET_SQL}),
per AS (SELECT company_id AS client_id, count(*) AS deals, count(*) FILTER (WHERE flag IN ('AMBER', 'RED')) AS at_risk
        FROM ob GROUP BY company_id)
SELECT cp.client_id, per.deals, per.at_risk, per.at_risk / per.deals * 100.0 AS health, cp.revenue
FROM cp JOIN per ON per.client_id = cp.client_id"""

REVENUE_PARETO_SQL = f"""
WITH cp AS ({CLIENT_PERIOD_SQL}),
t AS (SELECT {_fsum('revenue')} AS total, count(*) AS n FROM cp),
r AS (SELECT client_id, revenue,
             row_number() OVER (ORDER BY revenue DESC, client_id)::INTEGER AS rank,
             (sum(floor(revenue * 1000000.0 + 0.5)::BIGINT) OVER (
                 ORDER BY revenue DESC, client_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
                 / 1000000.0 AS running
      FROM cp),
s AS (SELECT r.*, CASE WHEN t.total > 0 THEN r.running / t.total END AS cum_share, t.total, t.n FROM r, t),
f AS (SELECT min(rank) AS first FROM s WHERE cum_share >= 0.8)
SELECT rank, client_id, revenue, cum_share,
       CASE WHEN total > 0 THEN (SELECT first FROM f) END::INTEGER AS pareto_rank,
       CASE WHEN total > 0 THEN {_r('(SELECT first FROM f) / n * 100.0', 0)} END AS pareto_pct
FROM s"""

SERVICE_PERIOD_SQL = f"""
WITH stm AS ({SERVICE_TYPE_MONTHLY_SQL}),
g AS (SELECT service_type, coalesce({_fsum('hours')}, 0.0) AS h, coalesce({_fsum('billable_hours')}, 0.0) AS b,
             coalesce({_fsum('cost')}, 0.0) AS c, coalesce({_fsum('revenue')}, 0.0) AS r
      FROM stm WHERE month BETWEEN '2030-01' AND '2030-09'
        AND NOT coalesce(contains(lower(service_type), 'intern') OR lower(service_type) = 'r&d', false)
      GROUP BY service_type),
k AS (SELECT * FROM g WHERE h > 10),
t AS (SELECT {_fsum('h')} AS th, {_fsum('b')} AS tb, {_fsum('c')} AS tc, {_fsum('r')} AS tr FROM k)
SELECT service_type, h AS hours, b AS billable_hours, c AS cost, r AS revenue,
       {_div('c', 'h')} AS acph, {_div('r', 'b')} AS arph, {_div('b', 'h')} * 100.0 AS util, {_div('r', 'h')} AS eff,
       r - c AS gm, CASE WHEN r > 0 THEN (r - c) / r * 100.0 WHEN c > 0 THEN -100.0 END AS gm_pct,
       {_div('r', 'c')} AS r_over_c, {_div('r', 'h')} - {_div('c', 'h')} AS pricing_power,
       {_div('tc', 'th')} AS bench_acph, {_div('tr', 'tb')} AS bench_arph, {_div('tr', 'th')} AS bench_eff,
       CASE WHEN tr > 0 THEN (tr - tc) / tr * 100.0 WHEN tc > 0 THEN -100.0 END AS bench_gm_pct
FROM k, t"""

SERVICE_TREND_SQL = f"""
WITH stm AS ({SERVICE_TYPE_MONTHLY_SQL}),
p AS (SELECT * FROM stm WHERE month BETWEEN '2030-01' AND '2030-09'),
g AS (SELECT service_type, month, coalesce({_fsum('hours')}, 0.0) AS h, coalesce({_fsum('revenue')}, 0.0) AS r
      FROM p GROUP BY 1, 2),
a AS (SELECT 'ALL' AS service_type, month, coalesce({_fsum('hours')}, 0.0) AS h,
             coalesce({_fsum('revenue')}, 0.0) AS r FROM p GROUP BY month)
SELECT service_type, month, CASE WHEN h > 1 THEN r / h END AS eff FROM g
UNION ALL
SELECT service_type, month, CASE WHEN h > 1 THEN r / h END AS eff FROM a"""

VARIANCE_SERVICE_MIX_SQL = f"""
WITH stm AS ({SERVICE_TYPE_MONTHLY_SQL}),
g AS (SELECT service_type, coalesce({_fsum('billable_hours')}, 0.0) AS billable_hours,
             coalesce({_fsum('revenue')}, 0.0) AS revenue
      FROM stm WHERE month >= '2030-01' GROUP BY service_type)
SELECT service_type, billable_hours, revenue, {_r('revenue / billable_hours', 2)} AS arph,
       {_r(f"({_r('revenue / billable_hours', 2)} - 112.0) * billable_hours", 0)} AS impact
FROM g WHERE billable_hours >= 10"""

SCOPE_CREEP_SQL = f"""
WITH ob AS ({OVERBUDGET_SQL}), dm AS ({DEAL_MONTHLY_SQL})
SELECT deal_id, deal_name, budgeted_hours, worked_hours, hours_burn, flag
FROM ob WHERE budgeted_hours > 2 AND worked_hours > 0
  AND deal_id IN (SELECT deal_id FROM dm WHERE month BETWEEN '2030-01' AND '2030-09')"""

LIFECYCLE_ISSUES_SQL = f"""
WITH a AS ({CLOSED_WITH_ACTIVITY_SQL}), b AS ({STALE_BUDGETS_SQL}), c AS ({MISSING_OVERSPEND_SQL})
SELECT 'closed_with_activity' AS issue_type, deal_id, deal_name, hours, entries, last_date,
       NULL::BIGINT AS days_inactive, NULL::DOUBLE AS burn, NULL::VARCHAR AS severity, NULL::VARCHAR AS issue,
       NULL::BIGINT AS live_services FROM a
UNION ALL
SELECT 'stale', deal_id, deal_name, NULL, NULL, NULL, days_inactive, burn, severity, NULL, NULL FROM b
UNION ALL
SELECT 'missing_overspend', deal_id, deal_name, NULL, NULL, NULL, NULL, NULL, NULL, issue, live_services FROM c"""

CLIENT_TOTALS_SQL = f"""
WITH cr AS ({CLIENT_REPORT_SQL}),
lb AS ({LEDGER_BY_BUDGET_SQL}),
pp AS ({PREPAID_BALANCES_SQL}),
rec AS (SELECT client_id, {_fsum('revenue')} AS recognized FROM lb WHERE client_id IS NOT NULL GROUP BY client_id),
j AS (SELECT cr.client_id, cr.client_name, cr.hours, cr.billable_hours, cr.cost, rec.recognized,
             CASE WHEN rec.recognized > 0 THEN rec.recognized ELSE cr.revenue END AS revenue,
             pp.company_id IS NOT NULL AS is_prepaid, coalesce(greatest(pp.remaining, 0.0), 0.0) AS excess
      FROM cr LEFT JOIN rec ON rec.client_id = cr.client_id LEFT JOIN pp ON pp.company_id = cr.client_id),
k AS (SELECT *, greatest(revenue - excess, 0.0) AS adj_revenue FROM j)
SELECT client_id, client_name, hours, billable_hours, cost, recognized, revenue, revenue - cost AS gross_margin,
       {_r(_pct0('revenue - cost', 'revenue'), 1)} AS gm_pct,
       {_r('CASE WHEN hours = 0 THEN 0.0 ELSE cost / hours END', 2)} AS acph,
       {_r('CASE WHEN billable_hours = 0 THEN 0.0 ELSE revenue / billable_hours END', 2)} AS arph,
       is_prepaid, excess, adj_revenue, adj_revenue - cost AS adj_margin,
       CASE WHEN is_prepaid AND adj_revenue - cost < 0 THEN 0.0
            ELSE {_r(_pct0('adj_revenue - cost', 'adj_revenue'), 1)} END AS adj_gm_pct
FROM k"""

LOSS_MAKING_CLIENTS_SQL = f"""
WITH ct AS ({CLIENT_TOTALS_SQL}),
r AS (SELECT * FROM ct
      WHERE NOT (lower(trim(client_name)) IS NULL OR lower(trim(client_name)) IN ('', 'our own agency', 'holding account'))
        AND hours > 15 AND (gross_margin < 0 OR (revenue <= 0 AND cost > 0)))
SELECT row_number() OVER (ORDER BY gross_margin, client_id)::INTEGER AS rank, client_id, client_name, hours, revenue,
       cost, gross_margin, CASE WHEN revenue <= 0 AND cost > 0 THEN -100.0 ELSE gm_pct END AS gm_pct_shown
FROM r"""


PSO_HEALTH_SQL = f"""
WITH {CURRENT_DEALS_CTE},{SERVICE_CTE}, cd AS ({_CD_BODY}),
dm AS ({DEAL_MONTHLY_SQL}),
span AS (SELECT DISTINCT deal_id, first_month, last_month FROM dm),
sv AS (SELECT cur_deal_id AS deal_id, pos, deleted_at IS NULL AS live, billing_type_id,
              coalesce(contains(lower(name), 'overspend') OR contains(lower(name), 'overspent'), false) AS ovs,
              coalesce(budget_cap_enabled, false) AND quantity * coalesce(price, 0) > 0
                  AND coalesce(revenue, 0) >= 0.9 * (quantity * coalesce(price, 0)) AS capped,
              {_r('coalesce(revenue, 0) / (quantity * coalesce(price, 0)) * 100.0', 1)} AS pct
       FROM svc WHERE cur_deal_id IS NOT NULL),
f AS (SELECT deal_id, count(*) FILTER (WHERE live) AS live_n, bool_or(ovs) AS has_ovs,
             bool_or(ovs AND NOT coalesce(billing_type_id = 3, false)) AS ovs_billable,
             arg_min(pct, pos) FILTER (WHERE capped) AS cap_pct, bool_or(capped) AS has_cap
      FROM sv GROUP BY deal_id),
b AS (SELECT cd.deal_id, cd.name AS deal_name, cd.closed_date, coalesce(cd.budgeted_hours, 0.0) AS bh,
             coalesce(cd.worked_hours, 0.0) AS wh, coalesce(f.live_n, 0) AS live_n,
             coalesce(f.has_ovs, false) AS has_ovs, coalesce(f.ovs_billable, false) AS ovs_billable,
             coalesce(f.has_cap, false) AS has_cap, f.cap_pct
      FROM cd LEFT JOIN f ON f.deal_id = cd.deal_id WHERE cd.is_client_budget AND cd.is_pso),
c AS (SELECT *, CASE WHEN bh = 0 AND wh > 0 THEN 999.9 WHEN bh = 0 THEN 0.0 ELSE {_r('wh / bh * 100.0', 1)} END AS burn
      FROM b),
i AS (SELECT *, list_filter([
          CASE WHEN bh = 0 AND wh > 0 THEN 'no_budget_set' END,
          CASE WHEN NOT has_ovs THEN 'missing_overspend' END,
          CASE WHEN live_n <> 2 THEN 'wrong_svc_count (' || live_n::VARCHAR || ')' END,
          CASE WHEN ovs_billable THEN 'overspend_billable' END,
          CASE WHEN burn > 100 THEN 'overbudget' END,
          CASE WHEN has_cap THEN 'cap_hit (' || printf('%.1f', cap_pct) || '%)' END], lambda x: x IS NOT NULL) AS l
      FROM c)
SELECT i.deal_id, deal_name, burn, array_to_string(l, ', ') AS issues, len(l)::INTEGER AS issue_count,
       CASE WHEN list_contains(l, 'overspend_billable') THEN 'critical' WHEN len(l) > 0 THEN 'warning' ELSE 'ok' END
           AS severity,
       closed_date, span.first_month, span.last_month
FROM i LEFT JOIN span ON span.deal_id = i.deal_id"""

PSO_ECONOMICS_SQL = f"""
WITH {CURRENT_DEALS_CTE}, cd AS ({_CD_BODY}), ph AS ({PSO_HEALTH_SQL}),
d AS (SELECT ph.issues, cd.is_open, coalesce(cd.revenue, 0.0) AS rev, coalesce(cd.cost, 0.0) AS cost,
             coalesce(cd.worked_hours, 0.0) AS wh, coalesce(cd.budgeted_hours, 0.0) AS bh,
             coalesce(contains(ph.issues, 'overbudget'), false) AS over
      FROM ph JOIN cd ON cd.deal_id = ph.deal_id),
g AS (SELECT count(*) FILTER (WHERE is_open) AS active, count(*) FILTER (WHERE is_open AND over) AS active_over,
             count(*) FILTER (WHERE NOT is_open) AS closed, count(*) FILTER (WHERE NOT is_open AND over) AS closed_over,
             coalesce({_fsum('rev')}, 0.0) AS r, coalesce({_fsum('cost')}, 0.0) AS c,
             coalesce({_fsum('CASE WHEN over THEN greatest(wh - bh, 0.0) END')}, 0.0) AS free_hours,
             coalesce({_fsum('wh')}, 0.0) AS w
      FROM d)
SELECT active, active_over, closed, closed_over, {_div('r', 'c')} AS revenue_cost_ratio, free_hours,
       {_div('free_hours * r', 'w')} AS lost_revenue
FROM g"""

DATA_HEALTH_SUMMARY_SQL = f"""
WITH eh AS ({ENTRY_HYGIENE_SQL}), ba AS ({BUDGET_AUDIT_SQL}), ph AS ({PSO_HEALTH_SQL}),
mo AS ({MISSING_OVERSPEND_SQL}), ca AS ({CLOSED_WITH_ACTIVITY_SQL}), sb AS ({STALE_BUDGETS_SQL}),
ob AS ({OVERBUDGET_SQL})
SELECT eh.entries, eh.no_note_pct, eh.zero_hours, eh.unapproved, eh.no_type,
       (SELECT count(*) FROM ba WHERE issue = 'no_budget') AS no_budget,
       (SELECT count(*) FROM ba WHERE issue = 'placeholder') AS placeholder,
       (SELECT count(*) FROM ph) AS pso_total,
       (SELECT count(*) FROM ph WHERE severity = 'critical') AS pso_critical,
       (SELECT count(*) FROM ph WHERE severity = 'warning') AS pso_warning,
       (SELECT count(*) FROM mo) AS missing_overspend,
       (SELECT count(*) FROM ca) AS closed_with_activity,
       (SELECT count(*) FROM sb) AS stale_total,
       (SELECT count(*) FROM sb WHERE severity = 'critical') AS stale_critical,
       (SELECT count(*) FROM ob WHERE flag = 'RED') AS red,
       (SELECT count(*) FROM ob WHERE flag = 'RED' AND budgeted_hours > 2) AS real_red,
       (SELECT count(*) FROM ob WHERE flag = 'AMBER') AS amber,
       (SELECT count(*) FROM ob WHERE flag = 'GREEN') AS green
FROM eh"""

TOP_CONTRIBUTORS_SQL = f"""
WITH stm AS ({SERVICE_TYPE_MONTHLY_SQL}), cm AS ({CLIENT_MONTHLY_SQL}),
u AS (SELECT 'service_type' AS kind, month, service_type AS name, revenue FROM stm
      WHERE month BETWEEN '2030-01' AND '2030-09'
      UNION ALL
      SELECT 'client', month, client_id::VARCHAR, revenue FROM cm WHERE month BETWEEN '2030-01' AND '2030-09'),
r AS (SELECT *, row_number() OVER (PARTITION BY month, kind ORDER BY revenue DESC, name) AS rn,
             (sum(floor(CASE WHEN revenue > 0 THEN revenue END * 1000000.0 + 0.5)::BIGINT)
                  OVER (PARTITION BY month, kind))::DOUBLE / 1000000.0 AS pos
      FROM u)
SELECT month, kind, name, revenue,
       CASE WHEN coalesce(pos, 0.0) = 0 THEN NULL ELSE {_r('revenue / pos * 100.0', 0)} END AS share
FROM r WHERE rn = 1"""

NONBILLABLE_DRILLDOWN_SQL = f"""
WITH be AS ({BILLABILITY_ENTRIES_SQL}),
r AS (SELECT * FROM be WHERE person_id IS NOT NULL),
p AS (SELECT person_id, coalesce({_fsum('hours')}, 0.0) AS ph FROM r GROUP BY person_id),
lv AS (
    SELECT 'person' AS level, person_id, NULL::VARCHAR AS client_name, NULL::VARCHAR AS service_type,
           NULL::VARCHAR AS deal_name, coalesce({_fsum('hours')}, 0.0) AS hours, count(*) AS entries
    FROM r GROUP BY person_id
    UNION ALL
    SELECT 'client_type', person_id, client_name, service_type, NULL, coalesce({_fsum('hours')}, 0.0), count(*)
    FROM r GROUP BY person_id, client_name, service_type
    UNION ALL
    SELECT 'deal', person_id, client_name, service_type, deal_name, coalesce({_fsum('hours')}, 0.0), count(*)
    FROM r GROUP BY person_id, client_name, service_type, deal_name)
SELECT lv.level, lv.person_id, lv.client_name, lv.service_type, lv.deal_name, lv.hours, lv.entries,
       {_r(_div('lv.hours', 'p.ph') + ' * 100.0', 1)} AS share
FROM lv JOIN p ON p.person_id = lv.person_id"""

MARGIN_DRIVERS_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + f"""
, p AS (SELECT month, util, {_div('revenue', 'billable_hours')} AS arph, cost, revenue FROM fm
        WHERE month BETWEEN '2030-01' AND '2030-09')
, l AS (UNPIVOT p ON util, arph, cost, revenue INTO NAME driver VALUE value)
, w AS (SELECT month, driver, value, lag(value) OVER (PARTITION BY driver ORDER BY month) AS prev_value,
               row_number() OVER (PARTITION BY driver ORDER BY month) AS rn FROM l)
SELECT month, driver, value, prev_value, value - prev_value AS change,
       CASE WHEN value - prev_value IS NULL OR abs(value - prev_value) < 0.05 THEN NULL
            WHEN (driver = 'cost' AND value - prev_value < 0) OR (driver <> 'cost' AND value - prev_value > 0)
            THEN 'better' ELSE 'worse' END AS verdict
FROM w WHERE rn > 1"""

QUADRANTS_SQL = f"""
WITH cp AS ({CLIENT_PERIOD_SQL}), sp AS ({SERVICE_PERIOD_SQL}),
pop AS (SELECT 'client' AS population, client_id::VARCHAR AS entity, revenue AS x, gm_pct AS y FROM cp
        UNION ALL
        SELECT 'service_type', service_type, revenue, gm_pct FROM sp WHERE revenue > 0),
k AS (SELECT * FROM pop WHERE y IS NOT NULL),
cuts AS (SELECT population, list_sort(list(x))[count(*) // 2 + 1] AS x_cut,
                list_sort(list(y))[count(*) // 2 + 1] AS y_cut FROM k GROUP BY population)
SELECT k.population, entity, x, y, x_cut, y_cut,
       (CASE WHEN x >= x_cut THEN 'high' ELSE 'low' END) || '_' || (CASE WHEN y >= y_cut THEN 'high' ELSE 'low' END)
           AS quadrant
FROM k JOIN cuts ON cuts.population = k.population"""


# The two plan layouts, restated: 2029 is the older layout, 2030 the newer one.
_PLAN_CELLS_CTE = """
fy AS (SELECT DISTINCT file, TRY_CAST(regexp_extract(file, '^plan_(\\d{4})', 1) AS INTEGER) AS year FROM plan_cells),
latest AS (SELECT year, max(file) AS file FROM fy WHERE year IS NOT NULL GROUP BY year),
pc AS (SELECT DISTINCT ON (p.file, p.sheet, p.row, p.col) l.year, p.sheet, p.row, p.col, p.text, p.number
       FROM plan_cells p JOIN latest l ON l.file = p.file)"""

PLAN_BUDGET_MONTHLY_SQL = f"""
WITH {_PLAN_CELLS_CTE},
fin AS (SELECT * FROM pc WHERE sheet = 'PLAN ' || year::VARCHAR),
lay AS (SELECT * FROM (VALUES (2029, 14, 39, 40, NULL, false), (2030, 2, 25, 26, 21, true))
        t(year, c0, m_row, mp_row, tc_row, has_pc)),
sp AS (SELECT y.year, m.m AS month_no, lay.c0 + m.m - 1 AS col, lay.m_row, lay.mp_row, lay.tc_row, lay.has_pc
       FROM (SELECT DISTINCT year FROM fin) y LEFT JOIN lay ON lay.year = y.year, range(1, 13) m(m)),
v AS (SELECT sp.year, sp.month_no,
             max(f.number) FILTER (WHERE f.row = 3) AS revenue,
             CASE WHEN bool_or(sp.has_pc) THEN
                 coalesce(max(f.number) FILTER (WHERE f.row = 12), 0.0) + coalesce(max(f.number) FILTER (WHERE f.row = 13), 0.0)
                 + coalesce(max(f.number) FILTER (WHERE f.row = 14), 0.0) + coalesce(max(f.number) FILTER (WHERE f.row = 16), 0.0)
                 + coalesce(max(f.number) FILTER (WHERE f.row = 17), 0.0)
             ELSE 0.0 END AS people_cost,
             max(f.number) FILTER (WHERE f.row = sp.tc_row) AS total_cost,
             max(f.number) FILTER (WHERE f.row = sp.m_row) AS margin,
             max(f.number) FILTER (WHERE f.row = sp.mp_row) AS mp
      FROM sp LEFT JOIN fin f ON f.year = sp.year AND f.col = sp.col
      GROUP BY sp.year, sp.month_no)
SELECT year::INTEGER AS year, printf('%04d-%02d', year, month_no) AS month, revenue, people_cost, total_cost, margin,
       {_r('CASE WHEN mp < 1 AND mp <> 0 THEN mp * 100.0 ELSE mp END', 1)} AS margin_pct
FROM v"""

PLAN_PEOPLE_TARGETS_SQL = f"""
WITH {_PLAN_CELLS_CTE},
st AS (SELECT * FROM pc WHERE sheet = 'Staff ' || year::VARCHAR),
lay AS (SELECT * FROM (VALUES (2029, 9, 28, NULL, NULL, 2, 12, 27, NULL, NULL),
                              (2030, 9, 26, 33, 35, 2, 13, 28, 112.0, 112.0))
        t(year, s0, s1, h0, h1, name_col, bill_col, rate_col, zero_rate, target_rate)),
rows AS (SELECT lay.*, r.r AS row FROM lay, range(1, 200) r(r)
         WHERE r.r BETWEEN s0 AND s1 OR (h0 IS NOT NULL AND r.r BETWEEN h0 AND h1)),
v AS (SELECT rows.year, rows.row, rows.h0, rows.zero_rate, rows.target_rate,
             max(st.text) FILTER (WHERE st.col = rows.name_col) AS name,
             max(st.number) FILTER (WHERE st.col = rows.bill_col) AS bill,
             max(st.number) FILTER (WHERE st.col = rows.rate_col) AS rate
      FROM rows JOIN st ON st.year = rows.year AND st.row = rows.row
      GROUP BY 1, 2, 3, 4, 5)
SELECT year::INTEGER AS year, row::INTEGER AS row, trim(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name,
       bill AS billability_target,
       CASE WHEN rate = 0 AND zero_rate IS NOT NULL THEN zero_rate ELSE rate END AS rate_target,
       coalesce(row >= h0, false) AS is_new_hire, target_rate AS budget_target_rate
FROM v WHERE regexp_matches(name, '[^\\s\\pZ\\x{{0B}}\\x{{85}}]')"""

FINANCIAL_VS_PLAN_MONTHLY_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + f"""
, fmx AS (SELECT fm.*, {_r(_pct0('revenue - cost', 'revenue'), 1)} AS gm_pct FROM fm)
, pb AS ({PLAN_BUDGET_MONTHLY_SQL})
SELECT fmx.month, fmx.revenue, fmx.invoiced, fmx.gm_pct, pb.revenue AS plan_revenue, pb.margin_pct AS plan_margin_pct,
       fmx.revenue - pb.revenue AS revenue_gap, fmx.invoiced - pb.revenue AS invoiced_gap
FROM fmx LEFT JOIN pb ON pb.month = fmx.month"""

PLAN_VS_ACTUAL_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + f"""
, p AS (SELECT * FROM fm WHERE month BETWEEN '2030-01' AND '2030-09')
, k AS (SELECT * FROM p WHERE (SELECT count(*) FROM p) <= 1 OR month <> (SELECT max(month) FROM p))
, pb AS ({PLAN_BUDGET_MONTHLY_SQL})
, a AS (SELECT count(*)::INTEGER AS months, coalesce({_fsum('revenue')}, 0.0) AS revenue,
               coalesce({_fsum('cost')}, 0.0) AS cost FROM k)
, b AS (SELECT {_fsum('revenue')} AS plan_revenue, {_fsum('margin')} AS plan_gm
        FROM pb WHERE month IN (SELECT month FROM k))
SELECT months, revenue, revenue - cost AS gm, {_div('revenue - cost', 'revenue')} * 100.0 AS gm_pct,
       plan_revenue, plan_gm, {_div('plan_gm', 'plan_revenue')} * 100.0 AS plan_gm_pct,
       {_div('revenue - plan_revenue', 'plan_revenue')} * 100.0 AS revenue_var_pct,
       {_div('(revenue - cost) - plan_gm', 'abs(plan_gm)')} * 100.0 AS gm_var_pct,
       {_div('revenue - cost', 'revenue')} * 100.0 - {_div('plan_gm', 'plan_revenue')} * 100.0 AS gm_pct_points
FROM a, b"""

RUN_RATE_FORECAST_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + f"""
, c AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS rn FROM fm WHERE month < '2030-09')
, st AS (SELECT count(*) AS n,
                (SELECT CAST(substr(month, 1, 4) AS INTEGER) FROM c WHERE rn = 1) AS year,
                (SELECT 12 - CAST(substr(month, 6, 2) AS INTEGER) FROM c WHERE rn = 1) AS k,
                {_fsum('CASE WHEN rn <= 3 THEN revenue END')} / 3 AS mv,
                {_fsum('CASE WHEN rn <= 3 THEN cost END')} / 3 AS mc,
                {_fsum('CASE WHEN rn <= 3 THEN hours END')} AS lh, {_fsum('CASE WHEN rn <= 3 THEN billable_hours END')} AS lb,
                {_fsum('CASE WHEN rn <= 3 THEN revenue END')} AS lr, {_fsum('CASE WHEN rn <= 3 THEN cost END')} AS lc,
                count(*) FILTER (WHERE rn BETWEEN 4 AND 6) AS pn,
                {_fsum('CASE WHEN rn BETWEEN 4 AND 6 THEN revenue END')} / 3 AS pmean
         FROM c)
, sd AS (SELECT sqrt({_fsum('CASE WHEN rn <= 3 THEN pow(revenue - (SELECT mv FROM st), 2) END')} / 3) AS sd,
                coalesce({_fsum("CASE WHEN substr(month, 1, 4) = (SELECT year FROM st)::VARCHAR THEN revenue END")}, 0.0) AS ytd,
                coalesce({_fsum("CASE WHEN substr(month, 1, 4) = (SELECT year FROM st)::VARCHAR THEN cost END")}, 0.0) AS ytd_cost
         FROM c)
, t AS (SELECT st.*, sd.*, CASE WHEN pn = 3 AND pmean <> 0 THEN (mv - pmean) / pmean * 100.0 END AS trend_pct
        FROM st, sd WHERE n >= 3)
SELECT year::INTEGER AS year, k::INTEGER AS months_left, mv AS mean_value, sd AS sd_value, ytd + k * mv AS year_end,
       ytd + k * (mv + sd) AS high, ytd + k * greatest(0.0, mv - sd) AS low, mc AS mean_cost,
       ytd_cost + k * mc AS year_end_cost, {_div('lb', 'lh')} * 100.0 AS util, {_div('lr', 'lb')} AS arph,
       {_div('lc', 'lh')} AS acph, trend_pct,
       CASE WHEN trend_pct > 3 THEN 'improving' WHEN trend_pct < -3 THEN 'declining' ELSE 'stable' END AS trend
FROM t"""


BUDGET_PEOPLE_SQL = f"""
WITH pp AS ({PLAN_PEOPLE_TARGETS_SQL}),
ee AS ({ENRICHED_ENTRIES_SQL}),
cand AS (SELECT DISTINCT person_id, person_name FROM ee WHERE person_id IS NOT NULL AND person_name IS NOT NULL),
plan AS (SELECT year, row, name AS plan_name, lower(name) AS plow,
                lower(regexp_split_to_array(trim(name, ' '), '\\s+')[1]) AS first,
                billability_target, rate_target
         FROM pp WHERE NOT is_new_hire),
pairs AS (SELECT * FROM (
    SELECT p.year, p.row, c.person_id, c.person_name,
           CASE WHEN c.person_name = p.plan_name THEN 1
                WHEN starts_with(lower(c.person_name), p.first) THEN 2
                WHEN contains(lower(c.person_name), p.plow) OR contains(p.plow, lower(c.person_name)) THEN 3 END AS tier
    FROM plan p, cand c) WHERE tier IS NOT NULL),
best AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year, row ORDER BY tier, person_name, person_id) AS rn FROM pairs)
    WHERE rn = 1)
SELECT p.year, p.row, p.plan_name, b.person_id, b.person_name, b.tier::INTEGER AS tier, p.billability_target, p.rate_target
FROM plan p LEFT JOIN best b ON b.year = p.year AND b.row = p.row"""

BLENDED_TARGETS_SQL = f"""
WITH pp AS ({PLAN_PEOPLE_TARGETS_SQL}), bp AS ({BUDGET_PEOPLE_SQL}),
m AS (SELECT year, coalesce(rate_target, 112.0) AS w, billability_target AS b
      FROM bp WHERE person_id IS NOT NULL AND billability_target IS NOT NULL),
u AS (SELECT year, sum(w * b) / sum(w) * 100.0 AS util FROM m GROUP BY year),
y AS (SELECT year, max(budget_target_rate) AS rate FROM pp GROUP BY year)
SELECT y.year::INTEGER AS year, coalesce(u.util, 57.0) AS target_util, coalesce(y.rate, 112.0) AS target_rate,
       coalesce(u.util, 57.0) / 100.0 * coalesce(y.rate, 112.0) AS target_eff
FROM y LEFT JOIN u ON u.year = y.year"""

PERSON_PERIOD_SQL = f"""
WITH pr AS ({PERSON_REVENUE_SQL}), pm AS ({PEOPLE_MONTHLY_SQL}),
bp AS ({BUDGET_PEOPLE_SQL}), bt AS ({BLENDED_TARGETS_SQL}),
j AS (SELECT pr.person_id, pr.hours, pr.billable_hours, pm.cost, pr.revenue FROM pr
      JOIN pm ON pm.person_id = pr.person_id AND pm.team = pr.team AND pm.month = pr.month
      WHERE pr.month BETWEEN '2030-01' AND '2030-09'),
g AS (SELECT person_id, coalesce({_fsum('hours')}, 0.0) AS h, coalesce({_fsum('billable_hours')}, 0.0) AS b,
             coalesce({_fsum('cost')}, 0.0) AS c, coalesce({_fsum('revenue')}, 0.0) AS r
      FROM j GROUP BY person_id),
t AS (SELECT person_id, arg_max(billability_target, row) AS target FROM bp
      WHERE year = 2030 AND person_id IS NOT NULL GROUP BY person_id),
x AS (SELECT g.person_id, h, b, c, r, {_div('b', 'h')} * 100.0 AS util, {_div('r', 'h')} AS eff, r - c AS gm,
             {_div('r - c', 'r')} * 100.0 AS gm_pct, {_div('c', 'b')} AS cost_per_billable,
             coalesce(t.target * 100.0, (SELECT max(target_util) FROM bt WHERE year = 2030)) AS target_util
      FROM g LEFT JOIN t ON t.person_id = g.person_id WHERE h > 0),
bench AS (SELECT {_fsum('eff')} / count(eff) AS mean_eff,
                 {_div(_fsum('r') + ' - ' + _fsum('c'), _fsum('r'))} * 100.0 AS pooled_gm FROM x)
SELECT person_id, h AS hours, b AS billable_hours, c AS cost, r AS revenue, util, eff, gm, gm_pct, cost_per_billable,
       target_util, util - target_util AS util_gap, eff - (SELECT mean_eff FROM bench) AS eff_gap,
       gm_pct - (SELECT pooled_gm FROM bench) AS gm_gap
FROM x"""

VARIANCE_UTILISATION_SQL = f"""
WITH pr AS ({PERSON_REVENUE_SQL}), bp AS ({BUDGET_PEOPLE_SQL}),
p AS (SELECT person_id, arg_max(billability_target, row) AS tu, arg_max(rate_target, row) AS tr FROM bp
      WHERE year = 2030 AND person_id IS NOT NULL GROUP BY person_id),
a AS (SELECT person_id, coalesce({_fsum('hours')}, 0.0) AS h, coalesce({_fsum('billable_hours')}, 0.0) AS b,
             coalesce({_fsum('revenue')}, 0.0) AS r
      FROM pr WHERE month >= '2030-01' GROUP BY person_id)
SELECT a.person_id, h AS hours, b AS billable_hours, {_div('b', 'h')} AS actual_util, tu AS target_util,
       {_div('r', 'b')} AS actual_arph, tr AS target_rate, {_r(f"({_div('b', 'h')} - tu) * h * tr", 0)} AS impact
FROM a JOIN p ON p.person_id = a.person_id"""

BRIDGE_BY_SERVICE_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + f"""
, pairs AS (SELECT * FROM (SELECT month, lag(month) OVER (ORDER BY month) AS prev_month FROM fm)
            WHERE prev_month IS NOT NULL)
, stm AS ({SERVICE_TYPE_MONTHLY_SQL})
, cur1 AS (SELECT p.month, p.prev_month, s.service_type, s.billable_hours AS b1, s.revenue AS r1
          FROM pairs p JOIN stm s ON s.month = p.month)
, prv0 AS (SELECT p.month, p.prev_month, s.service_type, s.billable_hours AS b0, s.revenue AS r0
          FROM pairs p JOIN stm s ON s.month = p.prev_month)
, j AS (SELECT coalesce(cur1.month, prv0.month) AS month, coalesce(cur1.service_type, prv0.service_type) AS service_type,
               coalesce(b1, 0.0) - coalesce(b0, 0.0) AS db, coalesce(r1, 0.0) - coalesce(r0, 0.0) AS dr
        FROM cur1 FULL OUTER JOIN prv0 ON prv0.month = cur1.month AND prv0.service_type = cur1.service_type)
, u AS (SELECT month, 'billable_hours' AS measure, service_type, db AS change FROM j WHERE abs(db) > 0.5
        UNION ALL
        SELECT month, 'revenue', service_type, dr FROM j WHERE abs(dr) > 50)
SELECT * FROM (
    SELECT month, measure,
           row_number() OVER (PARTITION BY month, measure ORDER BY abs(change) DESC, service_type)::INTEGER AS rank,
           service_type, change FROM u)
WHERE rank <= 3"""


def _pairs_cte() -> str:
    return """
pairs AS (SELECT * FROM (SELECT month, lag(month) OVER (ORDER BY month) AS prev_month FROM fm)
          WHERE prev_month IS NOT NULL)"""


BRIDGE_BY_PERSON_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()},{_pairs_cte()}" + f"""
, pm0 AS ({PEOPLE_MONTHLY_SQL})
, pm AS (SELECT person_id, month, coalesce({_fsum('hours')}, 0.0) AS h, coalesce({_fsum('billable_hours')}, 0.0) AS b,
                coalesce({_fsum('cost')}, 0.0) AS c FROM pm0 GROUP BY 1, 2)
, c1 AS (SELECT p.month, x.person_id, x.h AS h1, x.b AS b1, x.c AS c1 FROM pairs p JOIN pm x ON x.month = p.month)
, c0 AS (SELECT p.month, x.person_id, x.h AS h0, x.b AS b0, x.c AS c0 FROM pairs p JOIN pm x ON x.month = p.prev_month)
, j AS (SELECT coalesce(c1.month, c0.month) AS month, coalesce(c1.person_id, c0.person_id) AS person_id,
               coalesce(h1, 0.0) - coalesce(h0, 0.0) AS dh, coalesce(b1, 0.0) - coalesce(b0, 0.0) AS db,
               coalesce(c1.c1, 0.0) - coalesce(c0.c0, 0.0) AS dc,
               (coalesce(h1, 0.0) - coalesce(b1, 0.0)) - (coalesce(h0, 0.0) - coalesce(b0, 0.0)) AS dnb
        FROM c1 FULL OUTER JOIN c0 ON c0.month = c1.month AND c0.person_id = c1.person_id)
, u AS (SELECT month, 'billable_hours' AS measure, person_id, db AS change, dh AS delta_hours,
               abs(dh) > 5 AS hours_moved, abs(dnb) > 3 AS nonbillable_moved, NULL::BOOLEAN AS pay_change
        FROM j WHERE abs(db) > 0.5
        UNION ALL
        SELECT month, 'cost', person_id, dc, dh, NULL, NULL, abs(dc) > 1000 AND abs(dh) < 5 FROM j WHERE abs(dc) > 50)
SELECT month, measure, rank, person_id, change, delta_hours, hours_moved, nonbillable_moved, pay_change FROM (
    SELECT *, row_number() OVER (PARTITION BY month, measure ORDER BY abs(change) DESC, person_id)::INTEGER AS rank
    FROM u) WHERE rank <= 3"""

BRIDGE_RATE_BY_PERSON_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()},{_pairs_cte()}" + f"""
, pr AS ({PERSON_REVENUE_SQL})
, pm AS (SELECT person_id, month, coalesce({_fsum('billable_hours')}, 0.0) AS b, coalesce({_fsum('revenue')}, 0.0) AS r
         FROM pr GROUP BY 1, 2)
, j AS (SELECT p.month, x.person_id, x.b AS b1, x.r AS r1, y.b AS b0, y.r AS r0
        FROM pairs p JOIN pm x ON x.month = p.month JOIN pm y ON y.month = p.prev_month AND y.person_id = x.person_id
        WHERE x.b > 10 AND y.b > 10)
, d AS (SELECT month, person_id, b1, r1 / b1 - r0 / b0 AS delta_arph FROM j)
, k AS (SELECT month, person_id, delta_arph, b1 * delta_arph AS impact FROM d WHERE abs(delta_arph) > 2)
SELECT month, rank, person_id, delta_arph, impact FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY abs(impact) DESC, person_id)::INTEGER AS rank FROM k)
WHERE rank <= 3"""

BRIDGE_MIX_SHIFTS_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()},{_pairs_cte()}" + f"""
, psm AS ({PERSON_SERVICE_MONTHLY_SQL})
, c1 AS (SELECT p.month, x.person_id, x.service_type, x.billable_hours AS b1, x.nonbillable_hours AS n1
         FROM pairs p JOIN psm x ON x.month = p.month)
, c0 AS (SELECT p.month, x.person_id, x.service_type, x.billable_hours AS b0, x.nonbillable_hours AS n0
         FROM pairs p JOIN psm x ON x.month = p.prev_month)
, j AS (SELECT coalesce(c1.month, c0.month) AS month, coalesce(c1.person_id, c0.person_id) AS person_id,
               coalesce(c1.service_type, c0.service_type) AS service_type,
               coalesce(b1, 0.0) - coalesce(b0, 0.0) AS db, coalesce(n1, 0.0) - coalesce(n0, 0.0) AS dn
        FROM c1 FULL OUTER JOIN c0 ON c0.month = c1.month AND c0.person_id = c1.person_id
             AND c0.service_type = c1.service_type)
, u AS (SELECT month, person_id, 'billable' AS measure, service_type, db AS change, 4 AS k FROM j WHERE abs(db) > 3
        UNION ALL
        SELECT month, person_id, 'nonbillable', service_type, dn, 3 FROM j WHERE abs(dn) > 2)
SELECT month, person_id, measure, rank, service_type, change FROM (
    SELECT *, row_number() OVER (PARTITION BY month, person_id, measure
                                 ORDER BY abs(change) DESC, service_type)::INTEGER AS rank FROM u)
WHERE rank <= k"""

PEOPLE_TREND_SQL = f"""
WITH pr AS ({PERSON_REVENUE_SQL}), bt AS ({BLENDED_TARGETS_SQL}), pp AS ({PLAN_PEOPLE_TARGETS_SQL}),
r AS (SELECT * FROM pr WHERE month BETWEEN '2030-01' AND '2030-09'),
g AS (SELECT month, count(DISTINCT person_id) FILTER (WHERE hours > 0) AS headcount,
             coalesce({_fsum('hours')}, 0.0) AS h, coalesce({_fsum('billable_hours')}, 0.0) AS b,
             coalesce({_fsum('revenue')}, 0.0) AS rv, false AS total
      FROM r GROUP BY month
      UNION ALL
      SELECT 'PERIOD', count(DISTINCT person_id) FILTER (WHERE hours > 0), coalesce({_fsum('hours')}, 0.0),
             coalesce({_fsum('billable_hours')}, 0.0), coalesce({_fsum('revenue')}, 0.0), true FROM r)
SELECT month, headcount, h AS hours, b AS billable_hours, rv AS revenue, {_div('b', 'h')} * 100.0 AS util,
       {_div('rv', 'h')} AS eff, {_div('rv', 'b')} AS arph,
       CASE WHEN total THEN (SELECT avg(billability_target) * 100.0 FROM pp WHERE year = 2030)
            ELSE (SELECT max(target_util) FROM bt WHERE year = 2030) END AS target_util
FROM g"""

PEOPLE_MATRIX_SQL = f"""
WITH pr AS ({PERSON_REVENUE_SQL}),
r AS (SELECT * FROM pr WHERE month BETWEEN '2030-01' AND '2030-09'),
p AS (SELECT 'person' AS entity, person_id, month, coalesce({_fsum('hours')}, 0.0) AS hours,
             coalesce({_fsum('billable_hours')}, 0.0) AS b FROM r GROUP BY person_id, month),
o AS (SELECT 'pooled' AS entity, NULL::BIGINT AS person_id, month, coalesce({_fsum('hours')}, 0.0) AS hours,
             coalesce({_fsum('billable_hours')}, 0.0) AS b FROM r GROUP BY month),
u AS (SELECT entity, person_id, month, hours, CASE WHEN hours > 0 THEN b / hours * 100.0 END AS value FROM p
      UNION ALL
      SELECT entity, person_id, month, hours, CASE WHEN hours > 0 THEN b / hours * 100.0 END FROM o),
m AS (SELECT person_id, {_fsum('value')} / count(value) AS mean_value FROM u WHERE entity = 'person' GROUP BY person_id)
SELECT u.entity, u.person_id, u.month, u.hours, u.value, m.mean_value
FROM u LEFT JOIN m ON m.person_id = u.person_id"""

TRAJECTORY_SQL = f"""
WITH pr AS ({PERSON_REVENUE_SQL}),
r AS (SELECT * FROM pr WHERE month BETWEEN '2030-01' AND '2030-09'),
pm AS (SELECT person_id, month, coalesce({_fsum('hours')}, 0.0) AS h, coalesce({_fsum('billable_hours')}, 0.0) AS b,
              coalesce({_fsum('revenue')}, 0.0) AS rv FROM r GROUP BY 1, 2),
per AS (SELECT person_id, {_fsum('h')} AS ph, count(*) FILTER (WHERE h > 5) AS points FROM pm GROUP BY person_id),
pts AS (SELECT pm.person_id, pm.month, pm.b / pm.h * 100.0 AS util, pm.rv / pm.h AS eff, per.points
        FROM pm JOIN per ON per.person_id = pm.person_id WHERE pm.h > 5 AND per.ph > 10 AND per.points >= 2),
g AS (SELECT person_id, count(*) AS points, min(month) AS first_month, max(month) AS last_month,
             arg_max(util, month) - arg_min(util, month) AS du, arg_max(eff, month) - arg_min(eff, month) AS de
      FROM pts GROUP BY person_id)
SELECT person_id, points, first_month, last_month, du AS util_change, de AS eff_change,
       CASE WHEN du >= 0 AND de >= 0 THEN 'improving' WHEN du < 0 AND de < 0 THEN 'declining' ELSE 'mixed' END AS verdict
FROM g"""

EFFICIENCY_FRONTIER_SQL = f"""
WITH pp AS ({PERSON_PERIOD_SQL}),
r AS (SELECT person_id, util, eff,
             max(eff) OVER (ORDER BY util, person_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM pp WHERE util IS NOT NULL AND eff IS NOT NULL)
SELECT person_id, util, eff FROM r WHERE prior IS NULL OR eff >= prior"""

DRIVER_SCORES_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + f"""
, p AS (SELECT * FROM fm WHERE month BETWEEN '2030-01' AND '2030-09')
, v AS (SELECT month, 'util' AS driver, util AS value FROM p
        UNION ALL SELECT month, 'nonbillable_hours', hours - billable_hours FROM p
        UNION ALL SELECT month, 'arph', {_div('revenue', 'billable_hours')} FROM p
        UNION ALL SELECT month, 'acph', {_div('cost', 'hours')} FROM p)
, k AS (SELECT * FROM v WHERE value IS NOT NULL AND (SELECT count(*) FROM p) >= 2)
, m AS (SELECT driver, {_fsum('value')} / count(*) AS mean FROM k GROUP BY driver)
, s AS (SELECT k.driver, sqrt({_fsum('pow(k.value - m.mean, 2)')} / count(*)) AS sd
        FROM k JOIN m ON m.driver = k.driver GROUP BY k.driver)
, z AS (SELECT k.month, k.driver, k.value, m.mean, CASE WHEN s.sd = 0 THEN 1.0 ELSE s.sd END AS sd
        FROM k JOIN m ON m.driver = k.driver JOIN s ON s.driver = k.driver)
, c AS (SELECT *, least(greatest(((value - mean) / (1.5 * sd) + 1) / 2, 0.0), 1.0) AS raw FROM z)
SELECT month, driver, value, CASE WHEN driver IN ('nonbillable_hours', 'acph') THEN 1.0 - raw ELSE raw END AS score,
       value - mean AS delta
FROM c"""

OVERSPEND_IMPACT_SQL = f"""
WITH ob AS ({OVERBUDGET_SQL}), dm AS ({DEAL_MONTHLY_SQL}), sp AS ({SERVICE_PERIOD_SQL}),
r AS (SELECT * FROM ob WHERE NOT is_contingent AND budgeted_hours > 2
      AND deal_id IN (SELECT deal_id FROM dm WHERE month BETWEEN '2030-01' AND '2030-09')),
g AS (SELECT service_type, count(*) AS deals, count(*) FILTER (WHERE flag = 'RED') AS red,
             count(*) FILTER (WHERE flag = 'AMBER') AS amber, coalesce({_fsum('overspend_hours')}, 0.0) AS overspend_hours,
             {_fsum('revenue')} AS rv, {_fsum('budgeted_hours')} AS bh, {_fsum('worked_hours')} AS wh
      FROM r GROUP BY service_type)
SELECT g.service_type, deals, red, amber, overspend_hours, {_r('overspend_hours * sp.eff', 0)} AS lost_revenue,
       {_div('rv', 'bh')} - {_div('rv', 'wh')} AS rate_dilution
FROM g LEFT JOIN sp ON sp.service_type = g.service_type WHERE deals >= 2"""

REVENUE_LEAKS_SQL = f"""
WITH cp AS ({CLIENT_PERIOD_SQL}), bt AS ({BLENDED_TARGETS_SQL}),
r AS (SELECT client_id, eff, acph, (SELECT max(target_eff) FROM bt WHERE year = 2030) AS target_eff,
             coalesce(revenue > 0 AND eff < acph, false) AS losing FROM cp WHERE hours > 15),
l AS (SELECT 'losing' AS category, row_number() OVER (ORDER BY eff, client_id)::INTEGER AS rank, client_id, eff, acph,
             target_eff FROM r WHERE losing),
b AS (SELECT * FROM (
        SELECT 'below_target' AS category, row_number() OVER (ORDER BY eff, client_id)::INTEGER AS rank, client_id, eff,
               acph, target_eff FROM r WHERE NOT losing AND eff > 0 AND eff < target_eff) WHERE rank <= 10)
SELECT * FROM l UNION ALL SELECT * FROM b"""

BILLABILITY_VS_TARGET_SQL = f"""
WITH be AS ({BILLABILITY_ENTRIES_SQL}), ee AS ({ENRICHED_ENTRIES_SQL}), bp AS ({BUDGET_PEOPLE_SQL}),
nb AS (SELECT person_id, max(person_name) AS person_name, coalesce({_fsum('hours')}, 0.0) AS nonbillable_hours,
              count(*) AS entries FROM be WHERE person_id IS NOT NULL GROUP BY person_id),
tot AS (SELECT person_id, sum(minutes)::BIGINT::DOUBLE / 60.0 AS h, sum(billable_minutes)::BIGINT::DOUBLE / 60.0 AS b
        FROM ee WHERE person_id IN (SELECT person_id FROM nb) GROUP BY person_id),
t AS (SELECT person_id, arg_max(billability_target, year * 1000 + row) AS tg FROM bp WHERE person_id IS NOT NULL
      GROUP BY person_id)
SELECT nb.person_id, person_name, nonbillable_hours, entries,
       {_r(_div('nonbillable_hours', 'tot.h') + ' * 100.0', 1)} AS share,
       {_r(_div('tot.b', 'tot.h') + ' * 100.0', 1)} AS billable_pct,
       {_r('t.tg * 100.0', 1)} AS target,
       {_r(_div('tot.b', 'tot.h') + ' * 100.0 - t.tg * 100.0', 1)} AS gap
FROM nb LEFT JOIN tot ON tot.person_id = nb.person_id LEFT JOIN t ON t.person_id = nb.person_id"""


SERVICE_MATRIX_SQL = f"""
WITH stm AS ({SERVICE_TYPE_MONTHLY_SQL}),
t AS (SELECT service_type, month, {_fsum('revenue')} AS value FROM stm
      WHERE month BETWEEN '2030-01' AND '2030-09' GROUP BY 1, 2),
ts AS (SELECT *, greatest(0.0, min(value) OVER (PARTITION BY month)) AS lo, max(value) OVER (PARTITION BY month) AS hi
       FROM t),
tot AS (SELECT 'TOTAL' AS service_type, month, {_fsum('value')} AS value FROM t GROUP BY month),
tots AS (SELECT *, greatest(0.0, (SELECT min(value) FROM tot)) AS lo, (SELECT max(value) FROM tot) AS hi FROM tot),
u AS (SELECT service_type, month, value, CASE WHEN hi = lo THEN 0.5 ELSE (value - lo) / (hi - lo) END AS scaled FROM ts
      UNION ALL
      SELECT service_type, month, value, CASE WHEN hi = lo THEN 0.5 ELSE (value - lo) / (hi - lo) END FROM tots)
SELECT u.*, (sum(floor(value * 1000000.0 + 0.5)::BIGINT) OVER (PARTITION BY service_type))::DOUBLE / 1000000.0
           AS type_total
FROM u"""

SEASONAL_FORECAST_SQL = f"{WITH_TE},{LEDGER_MONTH_CTE},{_fm_cte()}" + f"""
, c AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS rn FROM fm WHERE month < '2030-09')
, base AS (SELECT count(*) AS n, {_fsum('CASE WHEN rn <= 3 THEN cost END')} / 3 AS bc,
                  {_fsum('CASE WHEN rn <= 3 THEN revenue END')} / 3 AS br FROM c)
, ref AS (SELECT * FROM fm WHERE month BETWEEN '2029-07' AND '2029-12')
, rm AS (SELECT {_fsum('cost')} / count(*) AS m FROM ref)
, f AS (SELECT CAST(substr(month, 6, 2) AS INTEGER) AS mno,
               CASE WHEN (SELECT m FROM rm) > 0 THEN cost / (SELECT m FROM rm) END AS fac FROM ref)
, fc AS (SELECT printf('2030-%02d', r.m) AS month, true AS is_forecast, coalesce(f.fac, 1.0) AS factor
         FROM range(10, 13) r(m) LEFT JOIN f ON f.mno = r.m)
, o AS (SELECT month, false AS is_forecast, cost, revenue, NULL::DOUBLE AS factor FROM fm WHERE month LIKE '2030-%'
        UNION ALL
        SELECT month, is_forecast, (SELECT bc FROM base) * factor, (SELECT br FROM base) * factor, factor FROM fc)
SELECT o.*, (SELECT {_fsum('cost')} FROM o) AS year_end_cost FROM o WHERE (SELECT n FROM base) >= 3"""

FORECAST_PATH_SQL = f"""
WITH rr AS ({RUN_RATE_FORECAST_SQL}), fmx AS ({FINANCIAL_MONTHLY_SQL}), pb AS ({PLAN_BUDGET_MONTHLY_SQL}),
m AS (SELECT rr.year, rr.mean_value, r.m FROM rr, range(1, 13) r(m)),
a AS (SELECT CAST(substr(month, 1, 4) AS INTEGER) AS y, CAST(substr(month, 6, 2) AS INTEGER) AS m, revenue
      FROM fmx WHERE month < '2030-09'),
p AS (SELECT CAST(substr(month, 1, 4) AS INTEGER) AS y, CAST(substr(month, 6, 2) AS INTEGER) AS m, revenue AS plan FROM pb),
j AS (SELECT m.year, m.m, m.mean_value, a.revenue AS actual, p.plan
      FROM m LEFT JOIN a ON a.y = m.year AND a.m = m.m LEFT JOIN p ON p.y = m.year AND p.m = m.m),
l AS (SELECT *, coalesce(max(CASE WHEN actual IS NOT NULL THEN m END) OVER (), 0) AS last FROM j),
v AS (SELECT *, actual IS NULL AND m > last AS is_forecast,
             CASE WHEN actual IS NOT NULL THEN actual WHEN m > last THEN mean_value ELSE 0.0 END AS value FROM l),
w AS (SELECT *, (sum(floor(value * 1000000.0 + 0.5)::BIGINT) OVER (ORDER BY m))::DOUBLE / 1000000.0 AS cum_value,
             (sum(floor(plan * 1000000.0 + 0.5)::BIGINT) OVER (ORDER BY m))::DOUBLE / 1000000.0 AS cum_plan,
             (sum(floor(plan * 1000000.0 + 0.5)::BIGINT) OVER ())::DOUBLE / 1000000.0 AS pt,
             (sum(floor(value * 1000000.0 + 0.5)::BIGINT) OVER ())::DOUBLE / 1000000.0 AS ye FROM v)
SELECT printf('%04d-%02d', year, m) AS month, is_forecast, value, cum_value, plan, cum_plan,
       CASE WHEN coalesce(pt, 0.0) = 0 THEN NULL ELSE (ye - pt) / pt * 100.0 END AS gap_pct
FROM w"""

_GRID = "(SELECT h, u, r FROM (VALUES (1000.0), (1500.0), (2000.0)) a(h), (VALUES (50.0), (60.0), (70.0)) b(u), " \
        "(VALUES (100.0), (112.0), (125.0)) c(r))"

DRIVER_SCENARIOS_SQL = f"""
WITH rr AS ({RUN_RATE_FORECAST_SQL}),
b AS (SELECT months_left AS k, year_end - months_left * mean_value AS ytd_rev,
             year_end_cost - months_left * mean_cost AS ytd_cost, mean_cost FROM rr),
s AS (SELECT 'h' || h::INTEGER::VARCHAR || '_u' || u::INTEGER::VARCHAR || '_r' || r::INTEGER::VARCHAR AS scenario_id,
             h * u / 100.0 * r AS monthly, h, r, b.* FROM b, {_GRID} g)
SELECT scenario_id, monthly AS monthly_revenue, ytd_rev + k * monthly AS year_end_revenue,
       ytd_cost + k * mean_cost AS year_end_cost, (ytd_rev + k * monthly) - (ytd_cost + k * mean_cost) AS gm,
       {_div('(ytd_rev + k * monthly) - (ytd_cost + k * mean_cost)', 'ytd_rev + k * monthly')} * 100.0 AS gm_pct,
       h * r * k / 100.0 AS util_point_value
FROM s"""

_PNL_LONG = f"""
fc AS ({PNL_FORECAST_SQL}),
bud AS (SELECT line, month_no, max(amount) AS bud FROM pnl_entries WHERE year = 2030 AND scenario = 'budget' GROUP BY 1, 2),
wide AS (SELECT fc.line, fc.month_no, fc.amount AS f, fc.n_closed, bud.bud
         FROM fc LEFT JOIN bud ON bud.line = fc.line AND bud.month_no = fc.month_no),
dm AS (SELECT month_no, max(n_closed) AS n_closed,
              sum(coalesce(f, 0.0)) FILTER (WHERE line IN ('service_rev', 'people_cost', 'direct_costs')) AS dm_f,
              CASE WHEN count(bud) FILTER (WHERE line IN ('service_rev', 'people_cost', 'direct_costs')) > 0 THEN
                   sum(coalesce(bud, 0.0)) FILTER (WHERE line IN ('service_rev', 'people_cost', 'direct_costs')) END AS dm_b,
              max(f) FILTER (WHERE line = 'service_rev') AS sr_f, max(bud) FILTER (WHERE line = 'service_rev') AS sr_b
       FROM wide GROUP BY month_no),
long AS (SELECT line, month_no, f, n_closed, bud FROM wide
         UNION ALL SELECT 'delivery_margin', month_no, dm_f, n_closed, dm_b FROM dm
         UNION ALL SELECT 'delivery_margin_pct', month_no, {_div('dm_f', 'sr_f')} * 100.0, n_closed,
                          {_div('dm_b', 'sr_b')} * 100.0 FROM dm)"""


def _tot(col: str, ytd: bool) -> str:
    cond = f"CASE WHEN month_no <= n_closed THEN {col} END" if ytd else col
    return f"CASE WHEN line LIKE '%\\_pct' ESCAPE '\\' THEN avg({cond}) ELSE sum({cond}) END"


def _var(a: str, b: str) -> str:
    return (f"CASE WHEN NOT has_budget THEN NULL WHEN line LIKE '%\\_pct' ESCAPE '\\' THEN {a} - {b} "
            f"WHEN {b} = 0 THEN NULL ELSE ({a} - {b}) / abs({b}) * 100.0 END")


def _status(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL OR abs({v}) <= 2 THEN 'neutral' WHEN {v} > 2 THEN 'favourable' "
            f"ELSE 'unfavourable' END")


PNL_STATEMENT_SQL = f"""
WITH {_PNL_LONG},
g AS (SELECT line, {_tot('f', True)} AS ytd_actual, {_tot('bud', True)} AS yb, {_tot('f', False)} AS fy_forecast,
             {_tot('bud', False)} AS fb, count(bud) > 0 AS has_budget FROM long GROUP BY line),
h AS (SELECT line, ytd_actual, CASE WHEN has_budget THEN yb END AS ytd_budget, fy_forecast,
             CASE WHEN has_budget THEN fb END AS fy_budget, has_budget FROM g),
v AS (SELECT *, {_var('ytd_actual', 'ytd_budget')} AS ytd_variance, {_var('fy_forecast', 'fy_budget')} AS fy_variance
      FROM h)
SELECT line, ytd_actual, ytd_budget, ytd_variance, {_status('ytd_variance')} AS ytd_status, fy_forecast, fy_budget,
       fy_variance, {_status('fy_variance')} AS fy_status
FROM v"""

PNL_SCENARIOS_SQL = f"""
WITH fc AS ({PNL_FORECAST_SQL}),
m AS (SELECT month_no, max(n_closed) AS n,
             max(amount) FILTER (WHERE line = 'service_rev') AS sr, max(amount) FILTER (WHERE line = 'turnover') AS t,
             max(amount) FILTER (WHERE line = 'reported_ebitda') AS e, max(amount) FILTER (WHERE line = 'other_rev') AS o,
             max(amount) FILTER (WHERE line = 'people_cost') AS pc, max(amount) FILTER (WHERE line = 'total_opex') AS ox
      FROM fc GROUP BY month_no),
b AS (SELECT month_no, max(amount) AS be FROM pnl_entries
      WHERE year = 2030 AND scenario = 'budget' AND line = 'reported_ebitda' GROUP BY month_no),
s AS (SELECT 'h' || g.h::INTEGER::VARCHAR || '_u' || g.u::INTEGER::VARCHAR || '_r' || g.r::INTEGER::VARCHAR AS scenario_id,
             m.*, b.be, g.h * g.u / 100.0 * g.r AS open_sr FROM m LEFT JOIN b ON b.month_no = m.month_no, {_GRID} g),
x AS (SELECT scenario_id, month_no::INTEGER AS month_no, be,
             CASE WHEN month_no <= n THEN sr ELSE open_sr END AS service_rev,
             CASE WHEN month_no <= n THEN t ELSE open_sr + coalesce(o, 0.0) END AS turnover,
             CASE WHEN month_no <= n THEN e
                  ELSE open_sr + coalesce(o, 0.0) + coalesce(pc, 0.0) + coalesce(ox, 0.0) END AS ebitda
      FROM s)
SELECT scenario_id, month_no, service_rev, turnover, ebitda,
       sum(ebitda) OVER (PARTITION BY scenario_id) - coalesce(sum(be) OVER (PARTITION BY scenario_id), 0.0)
           AS fy_ebitda_gap
FROM x"""

PLAN_SCENARIOS_SQL = f"""
WITH {_PLAN_CELLS_CTE},
pb AS ({PLAN_BUDGET_MONTHLY_SQL}),
hires AS (SELECT printf('%04d-%02d', year, CASE WHEN col BETWEEN 30 AND 41 THEN col - 29 ELSE col - 43 END) AS month,
                 sum(coalesce(number, 0.0)) FILTER (WHERE col BETWEEN 30 AND 41) AS hr,
                 sum(coalesce(number, 0.0)) FILTER (WHERE col BETWEEN 44 AND 55) AS hc
          FROM pc WHERE year = 2030 AND sheet = 'Staff 2030' AND row BETWEEN 33 AND 35
            AND (col BETWEEN 30 AND 41 OR col BETWEEN 44 AND 55)
          GROUP BY 1),
w AS (SELECT pb.month, pb.revenue + coalesce(h.hr, 0.0) AS revenue, pb.people_cost + coalesce(h.hc, 0.0) AS people_cost
      FROM pb LEFT JOIN hires h ON h.month = pb.month)
SELECT 'budget_current' AS scenario, month, revenue, people_cost, margin, margin_pct FROM pb
UNION ALL
SELECT 'budget_with_new_hires', month, revenue, people_cost, revenue - people_cost,
       {_r(_pct0('revenue - people_cost', 'revenue'), 1)} FROM w"""

VARIANCE_BRIDGE_SQL = f"""
WITH pb AS ({PLAN_BUDGET_MONTHLY_SQL}), stm AS ({SERVICE_TYPE_MONTHLY_SQL}),
mix AS ({VARIANCE_SERVICE_MIX_SQL}), ut AS ({VARIANCE_UTILISATION_SQL}),
a AS (SELECT coalesce({_fsum('revenue')}, 0.0) AS plan FROM pb
      WHERE month >= '2030-01' AND month <= (SELECT max(month) FROM stm WHERE month LIKE '2030-%')),
m AS (SELECT coalesce({_fsum('impact')}, 0.0) AS mix FROM mix),
u AS (SELECT coalesce({_fsum('impact')}, 0.0) AS ut FROM ut)
SELECT 1 AS step_no, 'plan' AS step, 'absolute' AS kind, plan AS amount, 0.0 AS start_value, plan AS end_value FROM a
UNION ALL
SELECT 2, 'service_mix', 'relative', mix, plan, plan + mix FROM a, m
UNION ALL
SELECT 3, 'utilisation', 'relative', ut, plan + mix, plan + mix + ut FROM a, m, u
UNION ALL
SELECT 4, 'implied_actual', 'total', plan + mix + ut, 0.0, plan + mix + ut FROM a, m, u"""


def _kpi_row(kpi: str, ya: str, yb: str, ff: str, fb: str, dm: bool, gap: bool) -> str:
    var = (lambda a, b: f"CASE WHEN {b} = 0 THEN NULL ELSE ({a} - {b}) / abs({b}) * 100.0 END") if dm else \
        (lambda a, b: f"CASE WHEN {b} > 0 THEN ({a} - {b}) / {b} * 100.0 END")
    g = (f"({_div(ya, 'turnover_ya')} - {_div(yb, 'turnover_yb')}) * 100.0" if gap else "NULL::DOUBLE")
    return (f"SELECT '{kpi}' AS kpi, {ya}::DOUBLE AS ytd_actual, {yb}::DOUBLE AS ytd_budget, "
            f"({var(ya, yb)})::DOUBLE AS ytd_variance, {ff}::DOUBLE AS fy_forecast, {fb}::DOUBLE AS fy_budget, "
            f"({var(ff, fb)})::DOUBLE AS fy_variance, ({g})::DOUBLE AS margin_gap_points FROM one")


_KPI_LINES = ("turnover", "service_rev", "other_rev", "commission", "gross_profit", "reported_ebitda", "delivery_margin")

PNL_KPIS_SQL = f"""
WITH st AS ({PNL_STATEMENT_SQL}),
one AS (SELECT {", ".join(f"max(ytd_actual) FILTER (WHERE line = '{ln}') AS {ln}_ya, max(ytd_budget) FILTER (WHERE line = '{ln}') AS {ln}_yb, max(fy_forecast) FILTER (WHERE line = '{ln}') AS {ln}_ff, max(fy_budget) FILTER (WHERE line = '{ln}') AS {ln}_fb" for ln in _KPI_LINES)},
               coalesce(bool_or(line = 'commission' AND ytd_budget IS NOT NULL), false) AS has_commission
        FROM st)
{_kpi_row('turnover', 'turnover_ya', 'turnover_yb', 'turnover_ff', 'turnover_fb', False, False)}
UNION ALL {_kpi_row('service_rev', 'service_rev_ya', 'service_rev_yb', 'service_rev_ff', 'service_rev_fb', False, False)}
UNION ALL {_kpi_row('commission', 'other_rev_ya', '(CASE WHEN has_commission THEN commission_yb ELSE other_rev_yb END)', 'NULL', 'NULL', False, False)}
UNION ALL {_kpi_row('gross_profit', 'gross_profit_ya', 'gross_profit_yb', 'NULL', 'NULL', False, True)}
UNION ALL {_kpi_row('reported_ebitda', 'reported_ebitda_ya', 'reported_ebitda_yb', 'reported_ebitda_ff', 'reported_ebitda_fb', False, True)}
UNION ALL {_kpi_row('delivery_margin', 'delivery_margin_ya', 'delivery_margin_yb', 'delivery_margin_ff', 'delivery_margin_fb', True, True)}"""

ADHOC_SQL_SQL = f"""
WITH v AS ({V_PERSON_UTILISATION_SQL})
SELECT team, sum(total_hours) AS hours, sum(billable_hours) AS billable_hours,
       round(sum(billable_hours) / nullif(sum(total_hours), 0) * 100, 1) AS util_pct
FROM v WHERE month >= '2030-01' GROUP BY team ORDER BY hours DESC, team LIMIT 100"""

PEOPLE_QUADRANTS_SQL = f"""
WITH p AS (SELECT * FROM ({PERSON_PERIOD_SQL}) WHERE revenue > 0 AND gm_pct IS NOT NULL),
v AS (SELECT 'workload' AS "view", person_id, hours AS x, util AS y,
             coalesce((SELECT max(target_util) FROM ({BLENDED_TARGETS_SQL}) WHERE year = 2030), 57.0) AS y_cut FROM p
      UNION ALL
      SELECT 'profitability', person_id, revenue, gm_pct, (SELECT (sum(revenue) - sum(cost)) / sum(revenue) * 100 FROM p) FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY "view" ORDER BY x) - 1 AS place, count(*) OVER (PARTITION BY "view") AS n FROM v),
c AS (SELECT "view", x AS x_cut FROM r WHERE place = n // 2)
SELECT "view", person_id, x, y, x_cut, y_cut,
       CASE "view" WHEN 'workload' THEN
            CASE WHEN x >= x_cut AND y >= y_cut THEN 'workhorse' WHEN x >= x_cut THEN 'spare_capacity'
                 WHEN y >= y_cut THEN 'efficient' ELSE 'underused' END
       ELSE CASE WHEN x >= x_cut AND y >= y_cut THEN 'star' WHEN x >= x_cut THEN 'revenue_leak'
                 WHEN y >= y_cut THEN 'niche' ELSE 'weak' END END AS quadrant
FROM v JOIN c USING ("view")"""

METRIC_GRIDS_SQL = f"""
WITH pr AS (SELECT r.*, m.cost FROM ({PERSON_REVENUE_SQL}) r JOIN ({PEOPLE_MONTHLY_SQL}) m USING (person_id, team, month)),
rows AS (
    SELECT 'person' AS population, person_id::VARCHAR AS entity, month, hours AS h, billable_hours AS b, cost AS c, revenue AS r FROM pr
    UNION ALL SELECT 'person', NULL, month, hours, billable_hours, cost, revenue FROM pr
    UNION ALL SELECT 'team', team, month, hours, billable_hours, cost, revenue FROM pr
    UNION ALL SELECT 'team', NULL, month, hours, billable_hours, cost, revenue FROM pr
    UNION ALL SELECT 'service_type', service_type, month, hours, billable_hours, cost, revenue FROM ({SERVICE_TYPE_MONTHLY_SQL})
    UNION ALL SELECT 'service_type', NULL, month, hours, billable_hours, cost, revenue FROM ({SERVICE_TYPE_MONTHLY_SQL})),
g AS (SELECT population, entity, month, {_fsum('h')} AS h, {_fsum('b')} AS b, coalesce({_fsum('c')}, 0) AS c, {_fsum('r')} AS r
      FROM rows GROUP BY ALL),
grid AS (SELECT e.population, e.entity, m.month FROM (SELECT DISTINCT population, entity FROM g) e
         JOIN (SELECT DISTINCT population, month FROM g) m USING (population)),
f AS (SELECT grid.*, h, b, c, r, grid.population = 'service_type' AS t FROM grid LEFT JOIN g
      ON g.population = grid.population AND g.month = grid.month AND g.entity IS NOT DISTINCT FROM grid.entity)
SELECT population, entity, month, h AS hours, b AS billable_hours, c AS cost, r AS revenue,
       CASE WHEN t OR h > 0 THEN r - c END AS margin,
       CASE WHEN h > 0 THEN b / h * 100 END AS util,
       CASE WHEN h > CASE WHEN t THEN 1 ELSE 0 END THEN r / h END AS eff,
       CASE WHEN h > CASE WHEN t THEN 1 ELSE 0 END THEN c / h END AS acph,
       CASE WHEN t AND b > 1 OR NOT t AND h > 0 AND b > 0 THEN r / b WHEN NOT t AND h > 0 THEN 0 END AS arph,
       CASE WHEN NOT t AND NOT coalesce(h > 0, false) THEN NULL WHEN r > 0 THEN (r - c) / r * 100
            WHEN c > 0 THEN -100 WHEN NOT t THEN 0 END AS margin_pct
FROM f"""

LATE_TIME_IMPACT_SQL = f"""{WITH_TE},
e AS (SELECT strftime(t.entry_date, '%Y-%m') AS month, coalesce(team_of.team, 'Unassigned') AS team, t.created_at,
             t.created_at::DATE > last_day(t.entry_date) AS late, coalesce(t.time, 0) AS m, coalesce(t.billable_time, 0) AS b,
             CASE WHEN s.billing_type_id = 2 THEN coalesce(t.billable_time, 0) * coalesce(s.price, 0) / 6000.0 ELSE 0 END AS r
      FROM time_entries t LEFT JOIN services s USING (service_id) LEFT JOIN team_of USING (person_id) WHERE t.entry_date IS NOT NULL)
SELECT month, team, count(*) AS entries, count(*) FILTER (WHERE late) AS late_entries, {_hours('m')} AS hours,
       coalesce(sum(m) FILTER (WHERE NOT late), 0) / 60.0 AS hours_at_close,
       CASE WHEN sum(m) > 0 THEN sum(b) / sum(m) * 100 END AS util,
       CASE WHEN sum(m) FILTER (WHERE NOT late) > 0
            THEN sum(b) FILTER (WHERE NOT late) / sum(m) FILTER (WHERE NOT late) * 100 END AS util_at_close,
       sum(r) AS entry_revenue, coalesce(sum(r) FILTER (WHERE NOT late), 0) AS revenue_at_close, max(created_at)::DATE AS settled_on
FROM e GROUP BY GROUPING SETS ((month, team), (month))"""

_AUDIT_LISTS = " UNION ALL ".join(
    f"SELECT '{name}' AS list, {item} AS item_id, deal_id, deal_name, {first} AS a, {second} AS b, {by_name} AS c FROM ({sql})"
    for name, sql, item, first, second, by_name in (
        ("budget_audit", BUDGET_AUDIT_SQL, "deal_id", "worked_hours", "NULL", "NULL"),
        ("missing_service_type", MISSING_SERVICE_TYPE_SQL, "deal_id", "hours", "NULL", "NULL"),
        ("pso_health", PSO_HEALTH_SQL, "deal_id", "issue_count", "burn", "NULL"),
        ("missing_overspend", MISSING_OVERSPEND_SQL, "deal_id", "live_services", "NULL", "NULL"),
        ("closed_with_activity", CLOSED_WITH_ACTIVITY_SQL, "deal_id", "hours", "NULL", "NULL"),
        ("stale_budgets", STALE_BUDGETS_SQL, "deal_id", "burn", "days_inactive", "NULL"),
        ("wrong_unit_services", WRONG_UNIT_SERVICES_SQL, "service_id", "NULL", "NULL", "deal_name"),
        ("wrong_billing_services", WRONG_BILLING_SERVICES_SQL, "service_id", "NULL", "NULL", "deal_name"),
    )
)

AUDIT_PAGES_SQL = f"""
WITH l AS ({_AUDIT_LISTS}),
p AS (SELECT *, row_number() OVER (PARTITION BY list ORDER BY a DESC NULLS LAST, b DESC NULLS LAST, c NULLS LAST, item_id) AS position,
             count(*) OVER (PARTITION BY list) AS n FROM l)
SELECT list, item_id, deal_id, deal_name, position, (position + 9) // 10 AS page, (n + 9) // 10 AS pages FROM p"""

FILTERED_EXTRACT_SQL = f"""
WITH {CURRENT_DEALS_CTE},
e AS (SELECT t.*, c.project_id, c.company_id FROM time_entries t LEFT JOIN services s USING (service_id)
      LEFT JOIN cur c ON c.deal_id = s.deal_id WHERE entry_date BETWEEN '2030-04-01' AND '2030-06-30'),
top AS (SELECT company_id FROM e JOIN companies c USING (company_id) WHERE coalesce(lower(trim(c.name)), '') <> 'our own agency'
        GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1)
SELECT entry_id, person_id, service_id, project_id, company_id, entry_date, time, billable_time, cost, work_cost, overhead_cost,
       note, approved, created_at
FROM e WHERE company_id = (SELECT company_id FROM top)"""

REFERENCE_SQL: dict[str, str] = {
    "enriched_entries": ENRICHED_ENTRIES_SQL,
    "current_deals": CURRENT_DEALS_SQL,
    "service_dimension": SERVICE_DIMENSION_SQL,
    "dominant_service_type": DOMINANT_SERVICE_TYPE_SQL,
    "ledger_by_month": LEDGER_BY_MONTH_SQL,
    "ledger_by_budget": LEDGER_BY_BUDGET_SQL,
    "ledger_by_service_type": LEDGER_BY_SERVICE_TYPE_SQL,
    "clean_bookings": CLEAN_BOOKINGS_SQL,
    "financial_monthly": FINANCIAL_MONTHLY_SQL,
    "people_summary": PEOPLE_SUMMARY_SQL,
    "team_summary": TEAM_SUMMARY_SQL,
    "people_monthly": PEOPLE_MONTHLY_SQL,
    "service_type_rates": SERVICE_TYPE_RATES_SQL,
    "client_monthly": CLIENT_MONTHLY_SQL,
    "deal_monthly": DEAL_MONTHLY_SQL,
    "person_service_monthly": PERSON_SERVICE_MONTHLY_SQL,
    "billability_entries": BILLABILITY_ENTRIES_SQL,
    "entry_hygiene": ENTRY_HYGIENE_SQL,
    "hygiene_monthly": HYGIENE_MONTHLY_SQL,
    "hygiene_person": HYGIENE_PERSON_SQL,
    "missing_service_type": MISSING_SERVICE_TYPE_SQL,
    "budget_audit": BUDGET_AUDIT_SQL,
    "stale_budgets": STALE_BUDGETS_SQL,
    "wrong_unit_services": WRONG_UNIT_SERVICES_SQL,
    "wrong_billing_services": WRONG_BILLING_SERVICES_SQL,
    "closed_with_activity": CLOSED_WITH_ACTIVITY_SQL,
    "client_report": CLIENT_REPORT_SQL,
    "rate_card_actions": RATE_CARD_ACTIONS_SQL,
    "filter_domains": FILTER_DOMAINS_SQL,
    "streaming_monthly_effort": STREAMING_MONTHLY_EFFORT_SQL,
    "table_validation": TABLE_VALIDATION_SQL,
    "v_monthly_financial": V_MONTHLY_FINANCIAL_SQL,
    "v_hygiene": V_HYGIENE_SQL,
    "v_client_profitability": V_CLIENT_PROFITABILITY_SQL,
    "prepaid_balances": PREPAID_BALANCES_SQL,
    "overbudget": OVERBUDGET_SQL,
    "flag_distribution": FLAG_DISTRIBUTION_SQL,
    "worst_overruns": WORST_OVERRUNS_SQL,
    "service_type_overbudget": SERVICE_TYPE_OVERBUDGET_SQL,
    "near_budget_alerts": NEAR_BUDGET_ALERTS_SQL,
    "missing_overspend": MISSING_OVERSPEND_SQL,
    "financial_totals": FINANCIAL_TOTALS_SQL,
    "deals_summary": DEALS_SUMMARY_SQL,
    "person_revenue": PERSON_REVENUE_SQL,
    "service_type_monthly": SERVICE_TYPE_MONTHLY_SQL,
    "yoy_monthly": YOY_MONTHLY_SQL,
    "v_deal_budget": V_DEAL_BUDGET_SQL,
    "client_period": CLIENT_PERIOD_SQL,
    "margin_bridge": MARGIN_BRIDGE_SQL,
    "yoy_to_date": YOY_TO_DATE_SQL,
    "scenario_defaults": SCENARIO_DEFAULTS_SQL,
    "pnl_forecast": PNL_FORECAST_SQL,
    "v_person_utilisation": V_PERSON_UTILISATION_SQL,
    "v_service_type_metrics": V_SERVICE_TYPE_METRICS_SQL,
    "person_scorecard": PERSON_SCORECARD_SQL,
    "overspend_entries": OVERSPEND_ENTRIES_SQL,
    "time_sinks": TIME_SINKS_SQL,
    "client_deal_health": CLIENT_DEAL_HEALTH_SQL,
    "revenue_pareto": REVENUE_PARETO_SQL,
    "service_period": SERVICE_PERIOD_SQL,
    "service_trend": SERVICE_TREND_SQL,
    "variance_service_mix": VARIANCE_SERVICE_MIX_SQL,
    "scope_creep": SCOPE_CREEP_SQL,
    "lifecycle_issues": LIFECYCLE_ISSUES_SQL,
    "client_totals": CLIENT_TOTALS_SQL,
    "loss_making_clients": LOSS_MAKING_CLIENTS_SQL,
    "pso_health": PSO_HEALTH_SQL,
    "pso_economics": PSO_ECONOMICS_SQL,
    "data_health_summary": DATA_HEALTH_SUMMARY_SQL,
    "top_contributors": TOP_CONTRIBUTORS_SQL,
    "nonbillable_drilldown": NONBILLABLE_DRILLDOWN_SQL,
    "margin_drivers": MARGIN_DRIVERS_SQL,
    "quadrants": QUADRANTS_SQL,
    "plan_budget_monthly": PLAN_BUDGET_MONTHLY_SQL,
    "plan_people_targets": PLAN_PEOPLE_TARGETS_SQL,
    "financial_vs_plan_monthly": FINANCIAL_VS_PLAN_MONTHLY_SQL,
    "plan_vs_actual": PLAN_VS_ACTUAL_SQL,
    "run_rate_forecast": RUN_RATE_FORECAST_SQL,
    "budget_people": BUDGET_PEOPLE_SQL,
    "blended_targets": BLENDED_TARGETS_SQL,
    "person_period": PERSON_PERIOD_SQL,
    "variance_utilisation": VARIANCE_UTILISATION_SQL,
    "bridge_by_service": BRIDGE_BY_SERVICE_SQL,
    "bridge_by_person": BRIDGE_BY_PERSON_SQL,
    "bridge_rate_by_person": BRIDGE_RATE_BY_PERSON_SQL,
    "bridge_mix_shifts": BRIDGE_MIX_SHIFTS_SQL,
    "people_trend": PEOPLE_TREND_SQL,
    "people_matrix": PEOPLE_MATRIX_SQL,
    "trajectory": TRAJECTORY_SQL,
    "efficiency_frontier": EFFICIENCY_FRONTIER_SQL,
    "driver_scores": DRIVER_SCORES_SQL,
    "overspend_impact": OVERSPEND_IMPACT_SQL,
    "revenue_leaks": REVENUE_LEAKS_SQL,
    "billability_vs_target": BILLABILITY_VS_TARGET_SQL,
    "service_matrix": SERVICE_MATRIX_SQL,
    "seasonal_forecast": SEASONAL_FORECAST_SQL,
    "forecast_path": FORECAST_PATH_SQL,
    "driver_scenarios": DRIVER_SCENARIOS_SQL,
    "pnl_statement": PNL_STATEMENT_SQL,
    "pnl_scenarios": PNL_SCENARIOS_SQL,
    "plan_scenarios": PLAN_SCENARIOS_SQL,
    "variance_bridge": VARIANCE_BRIDGE_SQL,
    "pnl_kpis": PNL_KPIS_SQL,
    "adhoc_sql": ADHOC_SQL_SQL,
    "people_quadrants": PEOPLE_QUADRANTS_SQL,
    "metric_grids": METRIC_GRIDS_SQL,
    "late_time_impact": LATE_TIME_IMPACT_SQL,
    "audit_pages": AUDIT_PAGES_SQL,
    "filtered_extract": FILTERED_EXTRACT_SQL,
}
