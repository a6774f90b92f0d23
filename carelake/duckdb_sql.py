"""DuckDB statements stating what the published queries return.

The landed tables are views named after them.  The shared fragments below
state the staffing model once (latest loads, standardized rows, roster, fact,
dimension attributes); each query constant builds on them.  Run-time
parameters are taken from the data as the jobs do: the newest recorded poll,
and 2024 for the yearly staffing level.  The tests run these statements in
DuckDB and compare the results with the Spark jobs.
"""

# Staffing rows of each source file's latest load.
LATEST_STAFF = """latest_staff AS (
  SELECT s.* FROM staff_daily s
  WHERE s.load_date = (SELECT max(m.load_date) FROM staff_daily m
                       WHERE m.source_file = s.source_file))"""

# Standardized staffing rows (over a CTE named by ``src``).
STD_FROM = """std0_{src} AS (
  SELECT *, lpad(provnum, 6, '0') AS ccn,
    CASE WHEN regexp_full_match(workdate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(workdate, '%m/%d/%Y') AS DATE) END AS work_date,
    (CASE WHEN hrs_rn IS NULL OR isnan(hrs_rn) THEN 0.0 ELSE hrs_rn END
     + CASE WHEN hrs_lpn IS NULL OR isnan(hrs_lpn) THEN 0.0 ELSE hrs_lpn END)
     + CASE WHEN hrs_cna IS NULL OR isnan(hrs_cna) THEN 0.0 ELSE hrs_cna END AS total_nurse_hours,
    CAST(coalesce(mdscensus, 0) AS BIGINT) AS mds_census
  FROM {src}),
{name} AS (
  SELECT *, strftime(work_date, '%Y-%m') AS year_month,
    CASE WHEN mds_census > 0 THEN total_nurse_hours / mds_census END AS nurse_to_patient_ratio
  FROM std0_{src})"""

STD = STD_FROM.format(src="latest_staff", name="std")
STD_ALL = STD_FROM.format(src="staff_daily", name="std_all")

# Roster rows of the latest load with model names.
ROSTER = """roster AS (
  SELECT lpad(cms_certification_number, 6, '0') AS ccn, provider_name,
         provider_state AS facility_state, number_of_certified_beds AS certified_beds,
         TRY_CAST(trim(number_of_certified_beds) AS DOUBLE) AS beds_value
  FROM provider_roster WHERE load_date = (SELECT max(load_date) FROM provider_roster))"""

FACT = """fact AS (
  SELECT s.ccn, s.work_date, s.year_month, r.provider_name, r.facility_state, r.certified_beds,
         s.mds_census, s.hrs_rn, s.hrs_lpn, s.hrs_cna, s.total_nurse_hours,
         s.nurse_to_patient_ratio,
         CASE WHEN r.beds_value > 0 THEN s.mds_census / r.beds_value END AS bed_utilization_rate
  FROM std s LEFT JOIN roster r ON s.ccn = r.ccn)"""

# First roster row per key by name, state, beds (NULLs last).
ATTRS = """attrs AS (
  SELECT ccn, provider_name, facility_state, certified_beds FROM (
    SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY provider_name ASC NULLS LAST,
             facility_state ASC NULLS LAST, certified_beds ASC NULLS LAST) AS rn
    FROM roster WHERE ccn IS NOT NULL) WHERE rn = 1)"""

ENRICHED = """enriched AS (
  SELECT f.ccn, f.work_date, f.year_month, a.provider_name, a.facility_state, a.certified_beds,
         f.mds_census, f.hrs_rn, f.hrs_lpn, f.hrs_cna, f.total_nurse_hours,
         f.nurse_to_patient_ratio, f.bed_utilization_rate
  FROM fact f LEFT JOIN attrs a ON f.ccn = a.ccn)"""

FACT_WITH_STATE_CTE = """fws AS (
  SELECT f.ccn, f.year_month, a.facility_state, f.nurse_to_patient_ratio
  FROM fact f LEFT JOIN attrs a ON f.ccn = a.ccn WHERE f.ccn IS NOT NULL)"""

MODEL = ",\n".join([LATEST_STAFF, STD, ROSTER, FACT, ATTRS, ENRICHED])

# All roster loads standardized, and the current row per facility.
ROSTER_ALL = """roster_all AS (
  SELECT lpad(cms_certification_number, 6, '0') AS ccn, provider_name,
         provider_state AS facility_state, number_of_certified_beds AS certified_beds,
         ownership_type, load_date
  FROM provider_roster)"""

SNAPSHOT = """snapshot AS (
  SELECT ccn, provider_name, facility_state, certified_beds, load_date FROM (
    SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY load_date DESC,
             provider_name ASC NULLS LAST, facility_state ASC NULLS LAST,
             certified_beds ASC NULLS LAST) AS rn
    FROM roster_all WHERE ccn IS NOT NULL) WHERE rn = 1)"""

QUALITY_LATEST = """quality AS (
  SELECT DISTINCT *, lpad(cms_certification_number, 6, '0') AS ccn FROM quality_claims
  WHERE load_date = (SELECT max(load_date) FROM quality_claims))"""

DAILY = """daily AS (
  SELECT ccn, work_date, sum(total_nurse_hours) AS hours, sum(mds_census) AS census
  FROM std WHERE ccn IS NOT NULL AND work_date IS NOT NULL GROUP BY ccn, work_date)"""

HPRD_2024 = """hprd AS (
  SELECT ccn, sum(total_nurse_hours) / sum(mds_census) AS hprd FROM std
  WHERE ccn IS NOT NULL AND work_date IS NOT NULL AND year(work_date) = 2024
  GROUP BY ccn HAVING sum(mds_census) > 0)"""

# The listing at the newest recorded poll, and its manifest by name.
LISTING_NOW = """run AS (SELECT max(poll_time) AS t FROM source_listing),
run_day AS (SELECT CAST(timezone('UTC', t) AS DATE) AS d FROM run),
last_poll AS (
  SELECT folder_id, poll_id FROM (
    SELECT folder_id, poll_id, row_number() OVER (PARTITION BY folder_id
             ORDER BY poll_time DESC, poll_id DESC) AS rn
    FROM (SELECT DISTINCT folder_id, poll_id, poll_time FROM source_listing, run
          WHERE poll_time <= run.t)) WHERE rn = 1),
listing_now AS (
  SELECT l.* FROM source_listing l JOIN last_poll p USING (folder_id, poll_id)
  WHERE NOT l.trashed),
manifest AS (
  SELECT name, file_id, modified_time FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY modified_time DESC, file_id DESC) AS rn
    FROM listing_now) WHERE rn = 1),
routed AS (
  SELECT r.name, r.dataset, m.file_id, m.modified_time,
         r.prefix || 'load_date=' || strftime((SELECT d FROM run_day), '%Y-%m-%d') || '/' || r.name
           AS target_path
  FROM ingest_routes r JOIN manifest m ON r.name = m.name),
status AS (
  SELECT r.name,
         CASE WHEN m.modified_time IS NULL THEN 'missing'
              WHEN m.modified_time = c.modified_time THEN 'skipped' ELSE 'landed' END AS status,
         c.modified_time AS previous_version, m.modified_time AS listed_version,
         CASE WHEN m.modified_time IS NOT NULL AND m.modified_time IS DISTINCT FROM c.modified_time
              THEN r.prefix || 'load_date=' || strftime((SELECT d FROM run_day), '%Y-%m-%d')
                   || '/' || r.name END AS target_path
  FROM ingest_routes r LEFT JOIN manifest m ON r.name = m.name
  LEFT JOIN ingest_checkpoint c ON r.name = c.name)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


RAW_LATEST_LOADS = _with(LATEST_STAFF) + "SELECT * FROM latest_staff"

STANDARDIZE_STAFFING = _with(LATEST_STAFF, STD) + """SELECT ccn, work_date, year_month,
  total_nurse_hours, mds_census, nurse_to_patient_ratio, source_file, load_date FROM std"""

STANDARDIZE_PROVIDER = _with(ROSTER) + """SELECT ccn, provider_name, facility_state,
  certified_beds, beds_value FROM roster"""

STAFFING_FACT = _with(LATEST_STAFF, STD, ROSTER, FACT) + "SELECT * FROM fact"

DIM_FACILITY = _with(MODEL) + """SELECT k.ccn, a.provider_name, a.facility_state, a.certified_beds
FROM (SELECT DISTINCT ccn FROM fact) k LEFT JOIN attrs a ON k.ccn = a.ccn"""

QUALITY_MEASURES_REFRESH = """SELECT * FROM quality_claims
WHERE load_date = (SELECT max(load_date) FROM quality_claims)"""

STAFFING_ENRICHED = _with(MODEL) + "SELECT * FROM enriched"

FACT_WITH_STATE = _with(MODEL, FACT_WITH_STATE_CTE) + "SELECT * FROM fws"

MONTHLY_STAFFING_KPIS = _with(MODEL) + """SELECT year_month,
  avg(nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio,
  avg(bed_utilization_rate) AS avg_bed_utilization_rate,
  sum(total_nurse_hours) AS total_nurse_hours,
  CAST(avg(mds_census) AS DOUBLE) AS avg_mds_census
FROM enriched GROUP BY year_month"""

FACILITY_KPIS = _with(MODEL) + """SELECT provider_name, ccn,
  avg(bed_utilization_rate) AS avg_bed_utilization_rate,
  avg(nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio,
  sum(total_nurse_hours) AS total_nurse_hours
FROM enriched GROUP BY provider_name, ccn"""

MONTHLY_RATIO_TREND = _with(MODEL) + """SELECT year_month,
  avg(nurse_to_patient_ratio) AS avg_ratio
FROM fact GROUP BY year_month ORDER BY year_month ASC NULLS LAST"""

# The same trend without the roster, over each staffing row once.
STAFFING_RATIO_TREND = MONTHLY_RATIO_TREND.replace("FROM fact", "FROM std")

STATE_STAFFING_RANKING = _with(MODEL, FACT_WITH_STATE_CTE) + """SELECT facility_state,
  avg(nurse_to_patient_ratio) AS avg_ratio
FROM fws GROUP BY facility_state
ORDER BY avg_ratio DESC NULLS LAST, facility_state ASC NULLS LAST"""

FACILITY_MONTHLY_TREND = _with(MODEL) + """SELECT ccn, provider_name, year_month,
  avg(nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio,
  avg(bed_utilization_rate) AS avg_bed_utilization_rate,
  sum(total_nurse_hours) AS total_nurse_hours,
  CAST(avg(mds_census) AS DOUBLE) AS avg_mds_census
FROM enriched GROUP BY ccn, provider_name, year_month"""

TOP_UTILIZATION_PROVIDERS = _with(MODEL) + """SELECT provider_name,
  avg(bed_utilization_rate) AS avg_utilization
FROM enriched GROUP BY provider_name
ORDER BY avg_utilization DESC NULLS LAST, provider_name ASC NULLS LAST LIMIT 10"""

TOP_NURSE_HOURS_PROVIDERS = _with(MODEL) + """SELECT provider_name,
  sum(total_nurse_hours) AS total_nurse_hours
FROM enriched GROUP BY provider_name
ORDER BY total_nurse_hours DESC NULLS LAST, provider_name ASC NULLS LAST LIMIT 10"""

STATE_MONTH_KPIS = _with(MODEL) + """SELECT facility_state, year_month,
  avg(nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio,
  sum(total_nurse_hours) AS total_nurse_hours,
  CAST(avg(mds_census) AS DOUBLE) AS avg_mds_census,
  count(DISTINCT ccn) AS facilities
FROM enriched GROUP BY facility_state, year_month"""

MONTHLY_KPIS_ROLLUP = _with(MODEL) + """SELECT 'state_month' AS level, facility_state, year_month,
  sum(total_nurse_hours) AS total_nurse_hours,
  avg(nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio, count(*) AS rows
FROM enriched GROUP BY facility_state, year_month
UNION ALL
SELECT 'state', facility_state, NULL, sum(total_nurse_hours), avg(nurse_to_patient_ratio), count(*)
FROM enriched GROUP BY facility_state
UNION ALL
SELECT 'all', NULL, NULL, sum(total_nurse_hours), avg(nurse_to_patient_ratio), count(*)
FROM enriched"""

ROLE_MIX_BY_STATE = _with(MODEL) + """SELECT facility_state, rn + lpn + cna AS total_hours,
  CASE WHEN rn + lpn + cna <> 0 THEN rn / (rn + lpn + cna) END AS rn_share,
  CASE WHEN rn + lpn + cna <> 0 THEN lpn / (rn + lpn + cna) END AS lpn_share,
  CASE WHEN rn + lpn + cna <> 0 THEN cna / (rn + lpn + cna) END AS cna_share
FROM (SELECT facility_state,
  sum(CASE WHEN hrs_rn IS NULL OR isnan(hrs_rn) THEN 0.0 ELSE hrs_rn END) AS rn,
  sum(CASE WHEN hrs_lpn IS NULL OR isnan(hrs_lpn) THEN 0.0 ELSE hrs_lpn END) AS lpn,
  sum(CASE WHEN hrs_cna IS NULL OR isnan(hrs_cna) THEN 0.0 ELSE hrs_cna END) AS cna
  FROM enriched GROUP BY facility_state)"""

OVER_CAPACITY_DAYS = _with(LATEST_STAFF, STD, ROSTER, FACT) + """SELECT ccn,
  count(DISTINCT work_date) AS over_days, count(*) AS over_rows,
  max(bed_utilization_rate) AS max_utilization
FROM fact WHERE bed_utilization_rate > 1 GROUP BY ccn"""

SHARED_PROVIDER_NAMES = _with(MODEL) + """, dim AS (
  SELECT k.ccn, a.provider_name, a.facility_state
  FROM (SELECT DISTINCT ccn FROM fact) k LEFT JOIN attrs a ON k.ccn = a.ccn)
SELECT provider_name, count(DISTINCT ccn) AS facilities, count(DISTINCT facility_state) AS states
FROM dim WHERE provider_name IS NOT NULL GROUP BY provider_name
HAVING count(DISTINCT ccn) >= 2"""

UNMATCHED_STAFFING_FACILITIES = _with(LATEST_STAFF, STD, ROSTER) + """SELECT ccn,
  count(*) AS fact_rows, min(work_date) AS first_work_date, max(work_date) AS last_work_date
FROM std s
WHERE s.ccn IS NULL OR NOT EXISTS (SELECT 1 FROM roster r WHERE r.ccn = s.ccn)
GROUP BY ccn"""

PROVIDERS_WITHOUT_STAFFING = _with(LATEST_STAFF, STD, ROSTER) + """SELECT ccn, provider_name,
  facility_state FROM (
  SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY provider_name ASC NULLS LAST,
           facility_state ASC NULLS LAST) AS rn
  FROM roster r WHERE r.ccn IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM std s WHERE s.ccn = r.ccn)) WHERE rn = 1"""

APPROX_FACILITIES_BY_MONTH = _with(LATEST_STAFF, STD) + """SELECT year_month,
  CAST(count(DISTINCT ccn) AS DOUBLE) AS facilities_estimate
FROM std GROUP BY year_month"""

BUSIEST_FACILITIES_APPROX = _with(LATEST_STAFF, STD, ROSTER, FACT) + """SELECT ccn,
  n / (SELECT count(*) FROM fact) AS share_estimate
FROM (SELECT ccn, count(*) AS n FROM fact WHERE ccn IS NOT NULL GROUP BY ccn)
WHERE n / (SELECT count(*) FROM fact) >= 0.05"""

FACILITY_QUARTER_HPRD = _with(LATEST_STAFF, STD) + """SELECT ccn, quarter, nurse_hours, rn_hours,
  resident_days,
  CASE WHEN resident_days > 0 THEN nurse_hours / resident_days END AS hprd,
  CASE WHEN resident_days > 0 THEN rn_hours / resident_days END AS rn_hprd
FROM (SELECT ccn, CAST(year(work_date) AS VARCHAR) || 'Q' || CAST(quarter(work_date) AS VARCHAR)
        AS quarter,
  sum(total_nurse_hours) AS nurse_hours,
  sum(CASE WHEN hrs_rn IS NULL OR isnan(hrs_rn) THEN 0.0 ELSE hrs_rn END) AS rn_hours,
  CAST(sum(mds_census) AS BIGINT) AS resident_days
  FROM std WHERE ccn IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL)"""

CONTRACT_STAFF_SHARE = _with(LATEST_STAFF, STD) + """SELECT ccn, year_month, contract_hours,
  total_hours, CASE WHEN total_hours <> 0 THEN contract_hours / total_hours END AS contract_share
FROM (SELECT ccn, year_month,
  sum((CASE WHEN hrs_rn_ctr IS NULL OR isnan(hrs_rn_ctr) THEN 0.0 ELSE hrs_rn_ctr END
     + CASE WHEN hrs_lpn_ctr IS NULL OR isnan(hrs_lpn_ctr) THEN 0.0 ELSE hrs_lpn_ctr END)
     + CASE WHEN hrs_cna_ctr IS NULL OR isnan(hrs_cna_ctr) THEN 0.0 ELSE hrs_cna_ctr END)
    AS contract_hours,
  sum(total_nurse_hours) AS total_hours
  FROM std WHERE ccn IS NOT NULL AND year_month IS NOT NULL GROUP BY ccn, year_month)"""

WEEKEND_STAFFING_GAP = _with(LATEST_STAFF, STD, DAILY) + """SELECT ccn, weekday_hprd, weekend_hprd,
  weekday_hprd - weekend_hprd AS gap FROM (
  SELECT ccn,
    CASE WHEN sum(census) FILTER (WHERE dayofweek(work_date) NOT IN (0, 6)) > 0
         THEN sum(hours) FILTER (WHERE dayofweek(work_date) NOT IN (0, 6))
              / sum(census) FILTER (WHERE dayofweek(work_date) NOT IN (0, 6)) END AS weekday_hprd,
    CASE WHEN sum(census) FILTER (WHERE dayofweek(work_date) IN (0, 6)) > 0
         THEN sum(hours) FILTER (WHERE dayofweek(work_date) IN (0, 6))
              / sum(census) FILTER (WHERE dayofweek(work_date) IN (0, 6)) END AS weekend_hprd
  FROM daily GROUP BY ccn)"""

FACILITY_ROLLING_7DAY_HPRD = _with(LATEST_STAFF, STD, DAILY) + """SELECT a.ccn, a.work_date,
  sum(b.hours) AS hours_7d, CAST(sum(b.census) AS BIGINT) AS census_7d,
  CASE WHEN sum(b.census) > 0 THEN sum(b.hours) / sum(b.census) END AS hprd_7d
FROM daily a JOIN daily b ON a.ccn = b.ccn
  AND b.work_date BETWEEN a.work_date - INTERVAL 6 DAY AND a.work_date
GROUP BY a.ccn, a.work_date"""

LOW_STAFFING_STREAKS = _with(LATEST_STAFF, STD, DAILY) + """, low AS (
  SELECT ccn, work_date,
    date_diff('day', DATE '1970-01-01', work_date)
      - row_number() OVER (PARTITION BY ccn ORDER BY work_date) AS island
  FROM daily WHERE census > 0 AND hours / census < 3.48),
streaks AS (SELECT ccn, island, count(*) AS len, min(work_date) AS start FROM low GROUP BY ALL)
SELECT ccn, CAST(sum(len) AS BIGINT) AS low_days, max(len) AS longest_streak,
  arg_min(start, (-len, start)) AS streak_start
FROM streaks GROUP BY ccn"""

CENSUS_MONTH_OVER_MONTH = _with(LATEST_STAFF, STD, DAILY) + """, monthly AS (
  SELECT ccn, strftime(work_date, '%Y-%m') AS year_month,
    CAST(avg(census) AS DOUBLE) AS avg_daily_census
  FROM daily GROUP BY ALL)
SELECT m.ccn, m.year_month, m.avg_daily_census, p.avg_daily_census AS prev_avg_daily_census,
  m.avg_daily_census - p.avg_daily_census AS change
FROM monthly m LEFT JOIN monthly p ON m.ccn = p.ccn
  AND strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.year_month"""

DAYS_WITHOUT_RN = _with(LATEST_STAFF, STD) + """SELECT ccn, strftime(work_date, '%Y-%m') AS year_month,
  count(*) AS reported_days, count(*) FILTER (WHERE census > 0 AND rn = 0) AS days_without_rn
FROM (SELECT ccn, work_date,
  sum(CASE WHEN hrs_rn IS NULL OR isnan(hrs_rn) THEN 0.0 ELSE hrs_rn END) AS rn,
  sum(coalesce(mdscensus, 0)) AS census
  FROM std WHERE ccn IS NOT NULL AND work_date IS NOT NULL GROUP BY ccn, work_date)
GROUP BY ALL"""

REPORTING_COVERAGE_GAPS = _with(LATEST_STAFF, STD) + """SELECT ccn, min(work_date) AS first_date,
  max(work_date) AS last_date, count(DISTINCT work_date) AS reported_days,
  date_diff('day', min(work_date), max(work_date)) + 1 - count(DISTINCT work_date) AS missing_days
FROM std WHERE ccn IS NOT NULL AND work_date IS NOT NULL GROUP BY ccn"""

STAFFING_VS_QUALITY = _with(LATEST_STAFF, STD, HPRD_2024, QUALITY_LATEST) + """SELECT measure_code,
  band, count(DISTINCT ccn) FILTER (WHERE adjusted_score IS NOT NULL) AS facilities,
  avg(adjusted_score) AS avg_adjusted_score
FROM (SELECT q.*, CASE WHEN h.hprd < 3 THEN 'under 3' WHEN h.hprd < 4 THEN '3 to 4'
                       ELSE '4 and over' END AS band
      FROM quality q JOIN hprd h ON q.ccn = h.ccn)
GROUP BY measure_code, band
HAVING count(DISTINCT ccn) FILTER (WHERE adjusted_score IS NOT NULL) > 0"""

QUALITY_MEASURE_SUMMARY = _with(QUALITY_LATEST, ROSTER_ALL, SNAPSHOT) + """SELECT q.measure_code,
  s.facility_state, count(DISTINCT q.ccn) AS facilities,
  count(*) FILTER (WHERE q.adjusted_score IS NULL) AS suppressed,
  avg(q.adjusted_score) AS avg_adjusted_score, min(q.adjusted_score) AS min_adjusted_score,
  max(q.adjusted_score) AS max_adjusted_score
FROM quality q LEFT JOIN snapshot s ON q.ccn = s.ccn
GROUP BY q.measure_code, s.facility_state"""

STATE_HPRD_PERCENTILE_RANK = _with(LATEST_STAFF, STD, HPRD_2024, ROSTER_ALL, SNAPSHOT) + """SELECT
  ccn, facility_state, hprd, state_rank, state_facilities,
  CASE WHEN state_facilities = 1 THEN 1.0
       ELSE (state_facilities - state_rank) / (state_facilities - 1) END AS percentile
FROM (SELECT h.ccn, s.facility_state, h.hprd,
  rank() OVER (PARTITION BY s.facility_state ORDER BY h.hprd DESC) AS state_rank,
  count(*) OVER (PARTITION BY s.facility_state) AS state_facilities
  FROM hprd h JOIN snapshot s ON h.ccn = s.ccn WHERE s.facility_state IS NOT NULL)"""

STAFFING_DUPLICATE_ROWS = """SELECT source_file, load_date, provnum, workdate, mdscensus, hrs_rn,
  copies
FROM (SELECT *, count(*) AS copies FROM staff_daily GROUP BY ALL HAVING count(*) > 1)"""

STAFFING_LATE_ROWS = _with(STD_ALL) + """, keys AS (
  SELECT ccn, work_date, cy_qtr, min(load_date) AS first_load FROM std_all
  WHERE ccn IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL),
q AS (SELECT cy_qtr, min(first_load) AS quarter_first FROM keys GROUP BY cy_qtr)
SELECT k.cy_qtr, count(*) AS keys,
  count(*) FILTER (WHERE k.first_load > q.quarter_first) AS late_keys,
  CAST(coalesce(max(date_diff('day', q.quarter_first, k.first_load)), 0) AS BIGINT)
    AS max_delay_days
FROM keys k JOIN q ON k.cy_qtr IS NOT DISTINCT FROM q.cy_qtr GROUP BY k.cy_qtr"""

DUPLICATE_PROVIDER_KEYS = _with(ROSTER) + """SELECT ccn, count(*) AS roster_rows,
  count(DISTINCT certified_beds) AS distinct_beds
FROM roster WHERE ccn IS NOT NULL GROUP BY ccn HAVING count(*) > 1"""

DATE_PARSE_FAILURES = _with(LATEST_STAFF, STD) + """SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE work_date IS NULL) AS unparsed_rows,
  min(workdate) FILTER (WHERE work_date IS NULL) AS example
FROM std GROUP BY source_file"""

RAW_STAFFING_VALIDATION = _with(LATEST_STAFF) + """SELECT source_file, load_date, provnum,
  workdate, reason FROM (
  SELECT *, CASE
    WHEN provnum IS NULL OR trim(provnum) = '' THEN 'null_key'
    WHEN NOT coalesce(regexp_full_match(workdate, '[0-9]{2}/[0-9]{2}/[0-9]{4}'), false)
         OR try_strptime(workdate, '%m/%d/%Y') IS NULL THEN 'bad_date'
    WHEN mdscensus IS NULL OR mdscensus < 0 THEN 'bad_census'
    WHEN hrs_rn IS NULL OR isnan(hrs_rn) OR hrs_rn < 0 OR hrs_lpn IS NULL OR isnan(hrs_lpn)
         OR hrs_lpn < 0 OR hrs_cna IS NULL OR isnan(hrs_cna) OR hrs_cna < 0 THEN 'bad_hours'
    END AS reason FROM latest_staff) WHERE reason IS NOT NULL"""

PROVIDER_LATEST_SNAPSHOT = _with(ROSTER_ALL, SNAPSHOT) + "SELECT * FROM snapshot"

PROVIDER_HISTORY_SCD2 = _with(ROSTER_ALL) + """, per_load AS (
  SELECT ccn, load_date, provider_name, facility_state, certified_beds, ownership_type FROM (
    SELECT *, row_number() OVER (PARTITION BY ccn, load_date ORDER BY provider_name ASC NULLS LAST,
      facility_state ASC NULLS LAST, certified_beds ASC NULLS LAST, ownership_type ASC NULLS LAST)
      AS rn FROM roster_all WHERE ccn IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT *, lag(load_date) OVER w IS NULL
    OR lag(provider_name) OVER w IS DISTINCT FROM provider_name
    OR lag(facility_state) OVER w IS DISTINCT FROM facility_state
    OR lag(certified_beds) OVER w IS DISTINCT FROM certified_beds
    OR lag(ownership_type) OVER w IS DISTINCT FROM ownership_type AS starts
  FROM per_load WINDOW w AS (PARTITION BY ccn ORDER BY load_date)),
versions AS (
  SELECT *, lead(load_date) OVER (PARTITION BY ccn ORDER BY load_date) AS valid_to
  FROM marked WHERE starts),
last_seen AS (SELECT ccn, max(load_date) AS last_load FROM per_load GROUP BY ccn)
SELECT v.ccn, v.load_date AS valid_from, v.valid_to, v.provider_name, v.facility_state,
  v.certified_beds, v.ownership_type,
  v.valid_to IS NULL AND l.last_load = (SELECT max(load_date) FROM per_load) AS is_current
FROM versions v JOIN last_seen l ON v.ccn = l.ccn"""

STAFFING_CORRECTIONS_UPSERT = """WITH keyed AS (
  SELECT DISTINCT *, lpad(provnum, 6, '0') AS ccn,
    CASE WHEN regexp_full_match(workdate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(workdate, '%m/%d/%Y') AS DATE) END AS work_date
  FROM staff_daily),
newest AS (
  SELECT *, max(load_date) OVER (PARTITION BY ccn, work_date) AS newest FROM keyed
  WHERE ccn IS NOT NULL AND work_date IS NOT NULL)
SELECT ccn, work_date, load_date, source_file, CAST(coalesce(mdscensus, 0) AS BIGINT) AS mds_census,
  (CASE WHEN hrs_rn IS NULL OR isnan(hrs_rn) THEN 0.0 ELSE hrs_rn END
   + CASE WHEN hrs_lpn IS NULL OR isnan(hrs_lpn) THEN 0.0 ELSE hrs_lpn END)
   + CASE WHEN hrs_cna IS NULL OR isnan(hrs_cna) THEN 0.0 ELSE hrs_cna END AS total_nurse_hours
FROM newest WHERE load_date = newest"""

SOURCE_MANIFEST = _with(LISTING_NOW) + """SELECT folder_id, file_id, name, modified_time
FROM listing_now"""

MANIFEST_BY_NAME = _with(LISTING_NOW) + "SELECT * FROM manifest"

ROUTE_FILES = _with(LISTING_NOW) + "SELECT * FROM routed"

MISSING_FILES = _with(LISTING_NOW) + """SELECT name, dataset, folder_id FROM ingest_routes
WHERE name NOT IN (SELECT name FROM listing_now)"""

READ_CHECKPOINT = "SELECT name, modified_time FROM ingest_checkpoint"

DETECT_CHANGES = _with(LISTING_NOW) + """SELECT r.name, r.modified_time AS listed_version,
  c.modified_time AS checkpoint_version,
  CASE WHEN c.modified_time IS NULL THEN 'new'
       WHEN c.modified_time = r.modified_time THEN 'unchanged' ELSE 'changed' END AS status
FROM routed r LEFT JOIN ingest_checkpoint c ON r.name = c.name"""

LAND_CHANGED_FILES = _with(LISTING_NOW) + """SELECT r.name, r.dataset,
  (SELECT d FROM run_day) AS load_date, r.target_path
FROM routed r LEFT JOIN ingest_checkpoint c ON r.name = c.name
WHERE c.modified_time IS NULL OR c.modified_time <> r.modified_time"""

UPSERT_CHECKPOINT = _with(LISTING_NOW) + """, landed AS (
  SELECT r.name, r.modified_time FROM routed r LEFT JOIN ingest_checkpoint c ON r.name = c.name
  WHERE c.modified_time IS NULL OR c.modified_time <> r.modified_time)
SELECT coalesce(l.name, c.name) AS name, coalesce(l.modified_time, c.modified_time) AS modified_time
FROM ingest_checkpoint c FULL OUTER JOIN landed l ON c.name = l.name"""

INCREMENTAL_INGEST_RUN = _with(LISTING_NOW) + "SELECT * FROM status"

RUN_SUMMARY = _with(LISTING_NOW) + """SELECT
  coalesce(list_sort(list(target_path) FILTER (WHERE status = 'landed')), []) AS uploaded_files,
  coalesce(list_sort(list(name) FILTER (WHERE status = 'skipped')), []) AS skipped_files,
  coalesce(list_sort(list(name) FILTER (WHERE status = 'missing')), []) AS missing_files,
  count(*) FILTER (WHERE status = 'landed') AS landed,
  count(*) FILTER (WHERE status = 'skipped') AS skipped,
  count(*) FILTER (WHERE status = 'missing') AS missing,
  count(*) FILTER (WHERE status = 'landed') > 0 AS refresh_triggered
FROM status"""

LISTING_LANDINGS = """WITH per_poll AS (
  SELECT name, poll_id, poll_time, modified_time AS version FROM (
    SELECT *, row_number() OVER (PARTITION BY name, poll_id
             ORDER BY modified_time DESC, file_id DESC) AS rn
    FROM source_listing WHERE NOT trashed) WHERE rn = 1
    AND name IN (SELECT name FROM ingest_routes)),
steps AS (
  SELECT p.*, CASE WHEN row_number() OVER w = 1 THEN c.modified_time
                   ELSE lag(p.version) OVER w END AS previous_version
  FROM per_poll p LEFT JOIN ingest_checkpoint c ON p.name = c.name
  WINDOW w AS (PARTITION BY p.name ORDER BY p.poll_time, p.poll_id))
SELECT name, poll_id, poll_time, version AS landed_version, previous_version,
  CAST(timezone('UTC', poll_time) AS DATE) AS load_date
FROM steps WHERE version IS DISTINCT FROM previous_version"""

# The header and the data lines of every recorded file version.
SOURCE_CONTENT = """heads AS (
  SELECT file_id, modified_time, min(row_number) AS header_row,
    list_transform(arg_min(cells, row_number), lambda x: lower(x)) AS columns
  FROM source_rows GROUP BY ALL),
content AS (
  SELECT h.*, r.row_number, r.cells FROM heads h
  JOIN source_rows r USING (file_id, modified_time) WHERE r.row_number > h.header_row)"""

# Each routed name's winning version at each poll that lists it.
POLLED_VERSIONS = """polled AS (
  SELECT l.name, l.poll_id, l.poll_time, l.modified_time, l.file_id, t.dataset, t.prefix
  FROM source_listing l JOIN ingest_routes t ON l.name = t.name WHERE NOT l.trashed
  QUALIFY row_number() OVER (PARTITION BY l.name, l.poll_id
    ORDER BY l.modified_time DESC, l.file_id DESC) = 1),
landed AS (
  SELECT * FROM polled QUALIFY modified_time IS DISTINCT FROM
    lag(modified_time) OVER (PARTITION BY name ORDER BY poll_time, poll_id))"""


def _cell(column: str) -> str:
    return f"cells[list_position(columns, '{column}')]"


# The staffing fact over the content of the file versions in a CTE ``now``.
FACT_OF_FILES = f"""staff AS (
  SELECT {_cell('provnum')} AS provnum, {_cell('workdate')} AS workdate,
    TRY_CAST({_cell('mdscensus')} AS BIGINT) AS mdscensus, TRY_CAST({_cell('hrs_rn')} AS DOUBLE) AS hrs_rn,
    TRY_CAST({_cell('hrs_lpn')} AS DOUBLE) AS hrs_lpn, TRY_CAST({_cell('hrs_cna')} AS DOUBLE) AS hrs_cna
  FROM content JOIN now USING (file_id, modified_time) WHERE dataset = 'staffing'),
{STD_FROM.format(src="staff", name="std")},
roster0 AS (
  SELECT {_cell('cms certification number (ccn)')} AS key, {_cell('provider name')} AS provider_name,
    {_cell('provider state')} AS facility_state, {_cell('number of certified beds')} AS certified_beds
  FROM content JOIN now USING (file_id, modified_time) WHERE dataset = 'provider'),
roster AS (
  SELECT *, lpad(key, 6, '0') AS ccn, TRY_CAST(trim(certified_beds) AS DOUBLE) AS beds_value FROM roster0),
{FACT}
SELECT ccn, work_date, year_month, provider_name, facility_state, certified_beds, mds_census,
  hrs_rn, hrs_lpn, hrs_cna, total_nurse_hours, nurse_to_patient_ratio, bed_utilization_rate FROM fact"""

CAUGHT_UP_FACT = _with(SOURCE_CONTENT, POLLED_VERSIONS, """now AS (
  SELECT * FROM landed QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY poll_time DESC, poll_id DESC) = 1)""", FACT_OF_FILES)

# The fact from only those files that the run at the newest poll lands.
FACT_OF_ONE_RUN = _with(SOURCE_CONTENT, POLLED_VERSIONS, f"""now AS (
  SELECT p.* FROM polled p JOIN ({INCREMENTAL_INGEST_RUN}) r
    ON p.name = r.name AND p.modified_time = r.listed_version AND r.status = 'landed'
  QUALIFY row_number() OVER (PARTITION BY p.name ORDER BY p.poll_time DESC, p.poll_id DESC) = 1)""", FACT_OF_FILES)

RAW_LOAD_CATALOG = _with(SOURCE_CONTENT, POLLED_VERSIONS) + f""", dated AS (
  SELECT *, CASE WHEN regexp_full_match({_cell('workdate')}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    THEN strftime(try_strptime({_cell('workdate')}, '%m/%d/%Y'), '%Y-%m') END AS month FROM content),
sizes AS (
  SELECT file_id, modified_time, any_value(columns) AS columns, count(*) AS data_rows,
    coalesce(list_sort(list(DISTINCT month) FILTER (month IS NOT NULL)), []) AS months,
    count(*) FILTER (month IS NULL) AS undated_rows
  FROM dated GROUP BY ALL),
entries AS (
  SELECT *, CAST(timezone('UTC', poll_time) AS DATE) AS load_date
  FROM landed JOIN sizes USING (file_id, modified_time)
  QUALIFY row_number() OVER (PARTITION BY name, CAST(timezone('UTC', poll_time) AS DATE)
    ORDER BY poll_time DESC, poll_id DESC) = 1),
named AS (
  SELECT *, list_filter(columns, lambda x: x IS NOT NULL) AS names FROM entries)
SELECT name, load_date, dataset, prefix || 'load_date=' || load_date || '/' || name AS target_path,
  modified_time AS landed_version,
  list_filter(names, lambda x, i: list_position(names, x) = i) AS header, data_rows,
  CASE WHEN dataset = 'staffing' THEN months ELSE [] END AS months,
  CASE WHEN dataset = 'staffing' THEN undated_rows ELSE 0 END AS undated_rows,
  load_date = max(load_date) OVER (PARTITION BY name) AS is_current
FROM named"""

INGEST_CHANGE_HISTORY = "WITH landings AS (" + LISTING_LANDINGS + """)
SELECT r.name, count(l.name) AS landings, min(l.poll_time) AS first_landed_at,
  max(l.poll_time) AS last_landed_at,
  count(l.name) FILTER (WHERE l.landed_version < l.previous_version) AS rollbacks
FROM ingest_routes r LEFT JOIN landings l ON r.name = l.name GROUP BY r.name"""

MINIMUM_STAFFING_COMPLIANCE = _with(LATEST_STAFF, STD) + """, q AS (
  SELECT ccn, CAST(year(work_date) AS VARCHAR) || 'Q' || CAST(quarter(work_date) AS VARCHAR)
           AS quarter,
    CAST(sum(mds_census) AS BIGINT) AS resident_days,
    sum(((CASE WHEN hrs_rndon IS NULL OR isnan(hrs_rndon) THEN 0.0 ELSE hrs_rndon END) + (CASE WHEN hrs_rnadmin IS NULL OR isnan(hrs_rnadmin) THEN 0.0 ELSE hrs_rnadmin END))
        + (CASE WHEN hrs_rn IS NULL OR isnan(hrs_rn) THEN 0.0 ELSE hrs_rn END)) AS rn_hours,
    sum((CASE WHEN hrs_lpnadmin IS NULL OR isnan(hrs_lpnadmin) THEN 0.0 ELSE hrs_lpnadmin END) + (CASE WHEN hrs_lpn IS NULL OR isnan(hrs_lpn) THEN 0.0 ELSE hrs_lpn END))
      AS lpn_hours,
    sum(((CASE WHEN hrs_cna IS NULL OR isnan(hrs_cna) THEN 0.0 ELSE hrs_cna END) + (CASE WHEN hrs_natrn IS NULL OR isnan(hrs_natrn) THEN 0.0 ELSE hrs_natrn END))
        + (CASE WHEN hrs_medaide IS NULL OR isnan(hrs_medaide) THEN 0.0 ELSE hrs_medaide END)) AS aide_hours
  FROM std WHERE ccn IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL),
r AS (
  SELECT ccn, quarter, resident_days,
    CASE WHEN resident_days > 0 THEN (rn_hours + lpn_hours + aide_hours) / resident_days END
      AS total_hprd,
    CASE WHEN resident_days > 0 THEN rn_hours / resident_days END AS rn_hprd,
    CASE WHEN resident_days > 0 THEN aide_hours / resident_days END AS aide_hprd
  FROM q)
SELECT *, coalesce(total_hprd >= 3.48, false) AS meets_total,
  coalesce(rn_hprd >= 0.55, false) AS meets_rn, coalesce(aide_hprd >= 2.45, false) AS meets_aide,
  coalesce(total_hprd >= 3.48, false) AND coalesce(rn_hprd >= 0.55, false)
    AND coalesce(aide_hprd >= 2.45, false) AS meets_all
FROM r"""

STAFFING_BY_OWNERSHIP = _with(LATEST_STAFF, STD) + """, owners AS (
  SELECT ccn, ownership_type FROM (
    SELECT lpad(cms_certification_number, 6, '0') AS ccn, ownership_type,
      row_number() OVER (PARTITION BY lpad(cms_certification_number, 6, '0')
        ORDER BY load_date DESC, provider_name ASC NULLS LAST, provider_state ASC NULLS LAST,
                 number_of_certified_beds ASC NULLS LAST) AS rn
    FROM provider_roster WHERE cms_certification_number IS NOT NULL) WHERE rn = 1)
SELECT o.ownership_type, s.year_month, count(DISTINCT s.ccn) AS facilities,
  sum(s.total_nurse_hours) AS nurse_hours, CAST(sum(s.mds_census) AS BIGINT) AS resident_days,
  CASE WHEN sum(s.mds_census) > 0 THEN sum(s.total_nurse_hours) / sum(s.mds_census) END AS hprd,
  CASE WHEN sum(s.total_nurse_hours) <> 0 THEN
    sum(((CASE WHEN s.hrs_rn_ctr IS NULL OR isnan(s.hrs_rn_ctr) THEN 0.0 ELSE s.hrs_rn_ctr END) + (CASE WHEN s.hrs_lpn_ctr IS NULL OR isnan(s.hrs_lpn_ctr) THEN 0.0 ELSE s.hrs_lpn_ctr END))
        + (CASE WHEN s.hrs_cna_ctr IS NULL OR isnan(s.hrs_cna_ctr) THEN 0.0 ELSE s.hrs_cna_ctr END)) / sum(s.total_nurse_hours) END
    AS contract_share
FROM std s LEFT JOIN owners o ON s.ccn = o.ccn
WHERE s.ccn IS NOT NULL AND s.year_month IS NOT NULL
GROUP BY o.ownership_type, s.year_month"""

STAFFING_BY_STAR_RATING = _with(LATEST_STAFF, STD) + """, ratings AS (
  SELECT ccn, overall_rating FROM (
    SELECT lpad(cms_certification_number, 6, '0') AS ccn, overall_rating,
      row_number() OVER (PARTITION BY lpad(cms_certification_number, 6, '0')
        ORDER BY load_date DESC, provider_name ASC NULLS LAST, provider_state ASC NULLS LAST,
                 number_of_certified_beds ASC NULLS LAST) AS rn
    FROM provider_roster WHERE cms_certification_number IS NOT NULL) WHERE rn = 1)
SELECT o.overall_rating, s.year_month, count(DISTINCT s.ccn) AS facilities,
  sum(s.total_nurse_hours) AS nurse_hours, CAST(sum(s.mds_census) AS BIGINT) AS resident_days,
  CASE WHEN sum(s.mds_census) > 0 THEN sum(s.total_nurse_hours) / sum(s.mds_census) END AS hprd,
  CASE WHEN sum(s.total_nurse_hours) <> 0 THEN
    sum(((CASE WHEN s.hrs_rn_ctr IS NULL OR isnan(s.hrs_rn_ctr) THEN 0.0 ELSE s.hrs_rn_ctr END) + (CASE WHEN s.hrs_lpn_ctr IS NULL OR isnan(s.hrs_lpn_ctr) THEN 0.0 ELSE s.hrs_lpn_ctr END))
        + (CASE WHEN s.hrs_cna_ctr IS NULL OR isnan(s.hrs_cna_ctr) THEN 0.0 ELSE s.hrs_cna_ctr END)) / sum(s.total_nurse_hours) END
    AS contract_share
FROM std s LEFT JOIN ratings o ON s.ccn = o.ccn
WHERE s.ccn IS NOT NULL AND s.year_month IS NOT NULL
GROUP BY o.overall_rating, s.year_month"""

STAFFING_WITH_ROSTER_AS_OF = _with(LATEST_STAFF, STD) + """, versions AS (""" + PROVIDER_HISTORY_SCD2 + """)
SELECT s.ccn, s.work_date, v.provider_name, v.facility_state, v.certified_beds, v.ownership_type,
  s.mds_census, s.total_nurse_hours,
  CASE WHEN TRY_CAST(trim(v.certified_beds) AS DOUBLE) > 0
       THEN s.mds_census / CAST(trim(v.certified_beds) AS DOUBLE) END AS bed_utilization_rate
FROM std s LEFT JOIN versions v ON s.ccn = v.ccn AND v.valid_from <= s.work_date
  AND (v.valid_to IS NULL OR v.valid_to > s.work_date)"""

STAFFING_AROUND_OWNERSHIP_CHANGE = _with(LATEST_STAFF, STD) + """, versions AS (""" + PROVIDER_HISTORY_SCD2 + """),
owners AS (
  SELECT ccn, valid_from AS change_date, ownership_type AS new_ownership,
    lag(ownership_type) OVER (PARTITION BY ccn ORDER BY valid_from) AS old_ownership
  FROM versions WHERE ownership_type IS NOT NULL),
spans AS (
  SELECT o.*, s.work_date, s.work_date < o.change_date AS earlier, s.total_nurse_hours, s.mds_census
  FROM owners o LEFT JOIN std s ON s.ccn = o.ccn
    AND s.work_date BETWEEN o.change_date - 90 AND o.change_date + 89
  WHERE old_ownership <> new_ownership)
SELECT ccn, change_date, old_ownership, new_ownership,
  CASE WHEN sum(mds_census) FILTER (WHERE earlier) > 0 THEN sum(total_nurse_hours) FILTER (WHERE earlier)
    / sum(mds_census) FILTER (WHERE earlier) END AS hprd_before,
  CASE WHEN sum(mds_census) FILTER (WHERE NOT earlier) > 0 THEN sum(total_nurse_hours) FILTER (WHERE NOT earlier)
    / sum(mds_census) FILTER (WHERE NOT earlier) END AS hprd_after,
  count(DISTINCT work_date) FILTER (WHERE earlier) AS days_before,
  count(DISTINCT work_date) FILTER (WHERE NOT earlier) AS days_after
FROM spans GROUP BY ALL"""

# The whole fact is built again for every landing day.
MONTHLY_KPIS_AS_PUBLISHED = _with(STD_ALL, ROSTER_ALL) + """, days AS (
  SELECT load_date AS as_of FROM staff_daily UNION SELECT load_date FROM provider_roster),
loads AS (
  SELECT as_of, source_file, max(load_date) AS load_date
  FROM days JOIN (SELECT DISTINCT source_file, load_date FROM staff_daily) ON load_date <= as_of
  GROUP BY as_of, source_file),
rosters AS (
  SELECT as_of, max(load_date) AS load_date FROM days JOIN provider_roster ON load_date <= as_of
  GROUP BY as_of),
listed AS (
  SELECT as_of, ccn, TRY_CAST(trim(certified_beds) AS DOUBLE) AS beds
  FROM rosters JOIN roster_all USING (load_date))
SELECT l.as_of, s.year_month, avg(s.nurse_to_patient_ratio) AS avg_nurse_to_patient_ratio,
  avg(CASE WHEN r.beds > 0 THEN s.mds_census / r.beds END) AS avg_bed_utilization_rate,
  sum(s.total_nurse_hours) AS total_nurse_hours, CAST(avg(s.mds_census) AS DOUBLE) AS avg_mds_census
FROM loads l JOIN std_all s ON s.source_file = l.source_file AND s.load_date = l.load_date
LEFT JOIN listed r ON r.as_of = l.as_of AND r.ccn = s.ccn
GROUP BY l.as_of, s.year_month"""

SOURCE_HEADER_CHANGES = """WITH per_poll AS (
  SELECT name, poll_id, poll_time, file_id, modified_time FROM source_listing
  WHERE NOT trashed AND name IN (SELECT name FROM ingest_routes)
  QUALIFY row_number() OVER (PARTITION BY name, poll_id ORDER BY modified_time DESC, file_id DESC) = 1),
landed AS (
  SELECT * FROM per_poll QUALIFY modified_time IS DISTINCT FROM
    lag(modified_time) OVER (PARTITION BY name ORDER BY poll_time, poll_id)),
cells AS (
  SELECT file_id, modified_time, lower(unnest(cells)) AS cell, generate_subscripts(cells, 1) AS place
  FROM source_rows QUALIFY rank() OVER (PARTITION BY file_id, modified_time ORDER BY row_number) = 1),
headers AS (
  SELECT file_id, modified_time, list(cell ORDER BY place) AS header FROM (
    SELECT file_id, modified_time, cell, min(place) AS place FROM cells WHERE cell IS NOT NULL
    GROUP BY ALL) GROUP BY ALL),
steps AS (
  SELECT *, lag(header) OVER (PARTITION BY name ORDER BY poll_time, poll_id) AS before
  FROM landed JOIN headers USING (file_id, modified_time))
SELECT name, poll_id, modified_time AS landed_version,
  list_sort(list_filter(header, lambda x: NOT list_contains(before, x))) AS added,
  list_sort(list_filter(before, lambda x: NOT list_contains(header, x))) AS removed,
  list_filter(header, lambda x: list_contains(before, x))
    <> list_filter(before, lambda x: list_contains(header, x)) AS reordered
FROM steps WHERE header <> before"""

CLEAN_FACILITY_DAYS = _with(LATEST_STAFF, """lines AS (SELECT DISTINCT * FROM latest_staff)""",
                            STD_FROM.format(src="lines", name="std")) + """, versions AS (""" + PROVIDER_HISTORY_SCD2 + """),
days AS (
  SELECT ccn, work_date, year_month, sum(total_nurse_hours) AS nurse_hours,
    CASE WHEN bool_and(coalesce(mdscensus >= 0, false)) THEN CAST(sum(mdscensus) AS BIGINT) END AS reported
  FROM std WHERE ccn IS NOT NULL AND work_date IS NOT NULL GROUP BY ALL),
filled AS (
  SELECT d.*, (SELECT arg_max(e.reported, e.work_date) FROM days e
    WHERE e.ccn = d.ccn AND e.reported IS NOT NULL AND e.work_date BETWEEN d.work_date - 7 AND d.work_date - 1) AS earlier
  FROM days d),
counted AS (SELECT *, coalesce(reported, earlier) AS census FROM filled)
SELECT c.ccn, c.work_date, c.year_month, c.nurse_hours, c.census,
  reported IS NULL AND earlier IS NOT NULL AS census_filled,
  CASE WHEN census > 0 THEN nurse_hours / census END AS hprd, v.facility_state, v.certified_beds,
  CASE WHEN TRY_CAST(trim(v.certified_beds) AS DOUBLE) > 0
       THEN census / CAST(trim(v.certified_beds) AS DOUBLE) END AS bed_utilization_rate
FROM counted c LEFT JOIN versions v ON c.ccn = v.ccn AND v.valid_from <= c.work_date
  AND (v.valid_to IS NULL OR v.valid_to > c.work_date)"""

# The state of every landing day is built in full and compared with the one before.
STAFFING_CHANGE_FEED = _with(STD_ALL) + """, landings AS (
  SELECT load_date AS as_of, lead(load_date) OVER (ORDER BY load_date) AS next_day
  FROM (SELECT DISTINCT load_date FROM staff_daily)),
loads AS (
  SELECT as_of, next_day, source_file, max(load_date) AS load_date
  FROM landings JOIN (SELECT DISTINCT source_file, load_date FROM staff_daily) ON load_date <= as_of
  GROUP BY ALL),
states AS (
  SELECT as_of, next_day, ccn, work_date, mds_census, hrs_rn, hrs_lpn, hrs_cna, count(*) AS copies
  FROM loads JOIN std_all USING (source_file, load_date) GROUP BY ALL)
SELECT as_of, ccn, work_date, mds_census, hrs_rn, hrs_lpn, hrs_cna, CAST(sum(copies) AS BIGINT) AS change
FROM (SELECT * EXCLUDE (next_day) FROM states
      UNION ALL SELECT next_day, * EXCLUDE (as_of, next_day, copies), -copies FROM states WHERE next_day IS NOT NULL)
GROUP BY ALL HAVING sum(copies) <> 0"""

STATE_HPRD_CHANGE_DRIVERS = _with(LATEST_STAFF, STD, ROSTER_ALL, SNAPSHOT) + """, kept AS (
  SELECT facility_state, ccn, year(work_date) AS y, sum(total_nurse_hours) AS h, sum(s.mds_census) AS c
  FROM std s JOIN snapshot p USING (ccn) WHERE year(work_date) IN (2023, 2024) AND facility_state IS NOT NULL
  GROUP BY ALL HAVING sum(s.mds_census) > 0),
rated AS (
  SELECT *, h / c AS r, c / sum(c) OVER w AS w, sum(h) OVER w / sum(c) OVER w AS total
  FROM kept WINDOW w AS (PARTITION BY facility_state, y)),
totals AS (
  SELECT facility_state, max(total) FILTER (WHERE y = 2023) AS t0, max(total) FILTER (WHERE y = 2024) AS t1
  FROM rated GROUP BY ALL HAVING count(DISTINCT y) = 2),
pairs AS (
  SELECT coalesce(a.facility_state, b.facility_state) AS facility_state, a.r AS r0, a.w AS w0, b.r AS r1, b.w AS w1
  FROM (SELECT * FROM rated WHERE y = 2023) a FULL JOIN (SELECT * FROM rated WHERE y = 2024) b USING (ccn))
SELECT facility_state, t0 AS hprd_2023, t1 AS hprd_2024,
  coalesce(sum((w0 + w1) / 2 * (r1 - r0)), 0) AS staffing_change,
  coalesce(sum((w1 - w0) * ((r0 + r1) / 2 - (t0 + t1) / 2)), 0) AS mix_change,
  coalesce(sum(w1 * (r1 - (t0 + t1) / 2)) FILTER (WHERE w0 IS NULL), 0) AS entry_change,
  coalesce(sum(-w0 * (r0 - (t0 + t1) / 2)) FILTER (WHERE w1 IS NULL), 0) AS exit_change
FROM pairs JOIN totals USING (facility_state) GROUP BY ALL"""

UNROUTED_FILE_MATCHES = """WITH listed AS (
  SELECT * FROM source_listing
  QUALIFY rank() OVER (PARTITION BY folder_id ORDER BY poll_time DESC, poll_id DESC) = 1),
present AS (SELECT * FROM listed WHERE NOT trashed),
stray AS (SELECT * FROM present WHERE name NOT IN (SELECT name FROM ingest_routes))
SELECT s.folder_id, s.file_id, s.name, s.modified_time, r.name AS closest_name,
  CAST(levenshtein(lower(s.name), lower(r.name)) AS BIGINT) AS distance,
  CASE WHEN r.name IS NOT NULL THEN r.name NOT IN (SELECT name FROM present) END AS closest_missing
FROM stray s LEFT JOIN ingest_routes r ON r.folder_id = s.folder_id
QUALIFY row_number() OVER (PARTITION BY s.folder_id, s.file_id
  ORDER BY levenshtein(lower(s.name), lower(r.name)), r.name) = 1"""

# Queries with a DuckDB statement, by query name.
BY_QUERY = {
    "staffing_with_roster_as_of": STAFFING_WITH_ROSTER_AS_OF,
    "staffing_around_ownership_change": STAFFING_AROUND_OWNERSHIP_CHANGE,
    "monthly_kpis_as_published": MONTHLY_KPIS_AS_PUBLISHED,
    "source_header_changes": SOURCE_HEADER_CHANGES,
    "raw_latest_loads": RAW_LATEST_LOADS,
    "standardize_staffing": STANDARDIZE_STAFFING,
    "standardize_provider": STANDARDIZE_PROVIDER,
    "staffing_batch_refresh": STAFFING_FACT,
    "processed_fact_scan": STAFFING_FACT,
    "dim_facility": DIM_FACILITY,
    "quality_measures_refresh": QUALITY_MEASURES_REFRESH,
    "staffing_enriched": STAFFING_ENRICHED,
    "fact_with_state": FACT_WITH_STATE,
    "monthly_staffing_kpis": MONTHLY_STAFFING_KPIS,
    "facility_kpis": FACILITY_KPIS,
    "monthly_ratio_trend": MONTHLY_RATIO_TREND,
    "state_staffing_ranking": STATE_STAFFING_RANKING,
    "facility_monthly_trend": FACILITY_MONTHLY_TREND,
    "top_utilization_providers": TOP_UTILIZATION_PROVIDERS,
    "top_nurse_hours_providers": TOP_NURSE_HOURS_PROVIDERS,
    "state_month_kpis": STATE_MONTH_KPIS,
    "monthly_kpis_rollup": MONTHLY_KPIS_ROLLUP,
    "role_mix_by_state": ROLE_MIX_BY_STATE,
    "over_capacity_days": OVER_CAPACITY_DAYS,
    "shared_provider_names": SHARED_PROVIDER_NAMES,
    "unmatched_staffing_facilities": UNMATCHED_STAFFING_FACILITIES,
    "providers_without_staffing": PROVIDERS_WITHOUT_STAFFING,
    "approx_facilities_by_month": APPROX_FACILITIES_BY_MONTH,
    "busiest_facilities_approx": BUSIEST_FACILITIES_APPROX,
    "facility_quarter_hprd": FACILITY_QUARTER_HPRD,
    "contract_staff_share": CONTRACT_STAFF_SHARE,
    "weekend_staffing_gap": WEEKEND_STAFFING_GAP,
    "facility_rolling_7day_hprd": FACILITY_ROLLING_7DAY_HPRD,
    "low_staffing_streaks": LOW_STAFFING_STREAKS,
    "census_month_over_month": CENSUS_MONTH_OVER_MONTH,
    "days_without_rn": DAYS_WITHOUT_RN,
    "reporting_coverage_gaps": REPORTING_COVERAGE_GAPS,
    "staffing_vs_quality": STAFFING_VS_QUALITY,
    "quality_measure_summary": QUALITY_MEASURE_SUMMARY,
    "state_hprd_percentile_rank": STATE_HPRD_PERCENTILE_RANK,
    "staffing_duplicate_rows": STAFFING_DUPLICATE_ROWS,
    "staffing_late_rows": STAFFING_LATE_ROWS,
    "duplicate_provider_keys": DUPLICATE_PROVIDER_KEYS,
    "date_parse_failures": DATE_PARSE_FAILURES,
    "raw_staffing_validation": RAW_STAFFING_VALIDATION,
    "provider_latest_snapshot": PROVIDER_LATEST_SNAPSHOT,
    "provider_history_scd2": PROVIDER_HISTORY_SCD2,
    "staffing_corrections_upsert": STAFFING_CORRECTIONS_UPSERT,
    "source_manifest": SOURCE_MANIFEST,
    "manifest_by_name": MANIFEST_BY_NAME,
    "route_files": ROUTE_FILES,
    "missing_files": MISSING_FILES,
    "read_checkpoint": READ_CHECKPOINT,
    "detect_changes": DETECT_CHANGES,
    "land_changed_files": LAND_CHANGED_FILES,
    "upsert_checkpoint": UPSERT_CHECKPOINT,
    "run_summary": RUN_SUMMARY,
    "listing_stream_ingest": LISTING_LANDINGS,
    "ingest_change_history": INGEST_CHANGE_HISTORY,
    "catch_up_ingest_and_refresh": CAUGHT_UP_FACT,
    "raw_load_catalog": RAW_LOAD_CATALOG,
    "minimum_staffing_compliance": MINIMUM_STAFFING_COMPLIANCE,
    "staffing_by_ownership": STAFFING_BY_OWNERSHIP,
    "staffing_by_star_rating": STAFFING_BY_STAR_RATING,
    "clean_facility_days": CLEAN_FACILITY_DAYS,
    "staffing_change_feed": STAFFING_CHANGE_FEED,
    "state_hprd_change_drivers": STATE_HPRD_CHANGE_DRIVERS,
    "unrouted_file_matches": UNROUTED_FILE_MATCHES,
}
