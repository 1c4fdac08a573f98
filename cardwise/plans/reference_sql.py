"""Reference SQL (DuckDB dialect) for the queries, used to check the Spark plans.

Each constant computes one query's result over the raw tables registered as views under their
names, for the default run date. The SQL spells out the business rules directly (window
ranking, correlated choices), independently of the Spark operators, so the two are compared
in tests.
"""

from __future__ import annotations

AS_OF = "DATE '2016-07-01'"
PRODUCT_AS_OF = "DATE '2016-06-01'"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def _date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE) END)"


def _money(c: str, strip_commas: bool = True) -> str:
    v = f"replace({c}, ',', '')" if strip_commas else c
    return f"try_cast({v} AS DECIMAL(18,2))"


SCORED_CATEGORIES_SQL = (
    "'ECom', 'Other Stores', 'Electronic & Compute', 'Auto', 'Quasi- Cash', 'Insurance', 'Healthcare', "
    "'Airlines', 'Dining & Bar', 'Groceries & Supermar', 'Telecom', 'F & F', 'Travel Agencies', 'ATM', "
    "'Apparel', 'Petrol', 'Utilities', 'Road', 'Courier', 'Jewellary', 'Education', 'Hotel', 'Misc', "
    "'Entertainment', 'Direct Mktg', 'POS', 'Cash', 'Railways', 'DTH', 'Car Rental'"
)
FAST_DECAY_SQL = "'Dining & Bar', 'Entertainment', 'Groceries & Supermar', 'Utilities', 'Petrol'"

LOOKUP_DEDUP_SQL = """
SELECT kind, raw_value, min(clean_value) AS clean_value, count(DISTINCT clean_value) AS candidates
FROM name_map WHERE raw_value IS NOT NULL GROUP BY kind, raw_value
"""

CARD_TRANSACTIONS_SQL = f"""
SELECT trim(t.account_no) AS account_no, t.feed AS type,
  {_date('t.date_of_txn')} AS date_of_txn,
  {_money('t.amount')} AS amount,
  t.merchant_name,
  coalesce(m.clean_value, t.merchant_name) AS cleaned_merchant_name,
  CASE WHEN t.feed = 'debit' THEN t.category END AS merchant_category,
  CASE WHEN t.feed = 'debit' THEN coalesce(c.clean_value, t.category) ELSE t.category END AS cleaned_merchant_category,
  CASE WHEN coalesce(m.clean_value, t.merchant_name) IS NOT DISTINCT FROM t.merchant_name THEN 0 ELSE 1 END AS verify,
  CASE WHEN t.feed = 'credit' THEN t.txn_flag END AS txn_flag,
  CAST(NULL AS VARCHAR) AS tran_particular, t.tid, t.source_file
FROM txn_feed t
LEFT JOIN ({LOOKUP_DEDUP_SQL}) m ON m.kind = 'merchant' AND m.raw_value = t.merchant_name
LEFT JOIN ({LOOKUP_DEDUP_SQL}) c ON c.kind = 'category' AND c.raw_value = t.category
WHERE t.feed IN ('credit', 'debit') AND NOT {_blank('t.account_no')}
"""

CREDIT_TRANSACTIONS_SQL = f"SELECT * FROM ({CARD_TRANSACTIONS_SQL}) WHERE type = 'credit'"
DEBIT_TRANSACTIONS_SQL = f"SELECT * FROM ({CARD_TRANSACTIONS_SQL}) WHERE type = 'debit'"

SAVINGS_TRANSACTIONS_SQL = f"""
SELECT trim(account_no) AS account_no, 'savings' AS type, {_date('date_of_txn')} AS date_of_txn,
  {_money('amount')} AS amount, CAST(NULL AS VARCHAR) AS merchant_name,
  CAST(NULL AS VARCHAR) AS cleaned_merchant_name, CAST(NULL AS VARCHAR) AS merchant_category,
  CAST(NULL AS VARCHAR) AS cleaned_merchant_category, CAST(NULL AS INTEGER) AS verify,
  CAST(NULL AS VARCHAR) AS txn_flag, tran_particular, CAST(NULL AS VARCHAR) AS tid, source_file
FROM savings_feed WHERE NOT {_blank('account_no')}
"""

UNIFIED_TRANSACTIONS_SQL = f"({CARD_TRANSACTIONS_SQL}) UNION ALL ({SAVINGS_TRANSACTIONS_SQL})"

CARD_ACCOUNTS_SQL = f"""
WITH v AS (
  SELECT trim(account_no) AS account_no, trim(ucic) AS ucic, card_type, add_on_card, feed AS type, source_file
  FROM holder_feed WHERE NOT {_blank('account_no')} AND NOT {_blank('ucic')}
), a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_no ORDER BY source_file DESC NULLS LAST,
      ucic DESC NULLS LAST, card_type DESC NULLS LAST, add_on_card DESC NULLS LAST, type DESC) AS rn
    FROM v) WHERE rn = 1
), s AS (
  SELECT * FROM (
    SELECT trim(accountno) AS acct, bc1, bc2, row_number() OVER (PARTITION BY trim(accountno)
      ORDER BY stm_date DESC NULLS LAST, month DESC NULLS LAST,
      bc1 DESC NULLS LAST, bc2 DESC NULLS LAST) AS rn
    FROM statement_feed WHERE accountno IS DISTINCT FROM 'accountno' AND NOT {_blank('accountno')}) WHERE rn = 1
)
SELECT a.account_no, a.ucic, a.card_type, a.add_on_card, a.type,
  CASE WHEN a.type = 'credit' THEN s.bc1 END AS bc1, CASE WHEN a.type = 'credit' THEN s.bc2 END AS bc2
FROM a LEFT JOIN s ON s.acct = a.account_no
"""


def _customers_sql(feed: str) -> str:
    debit = feed == "debit"
    extra = "employment_status, marital_status" if debit else "NULL AS employment_status, NULL AS marital_status"
    extra_order = ", employment_status DESC NULLS LAST, marital_status DESC NULLS LAST" if debit else ""
    return f"""
WITH v AS (
  SELECT trim(ucic) AS ucic, trim(account_no) AS acct, source_file, city, gender, age, {extra}
  FROM holder_feed WHERE feed = '{feed}' AND NOT {_blank('account_no')} AND NOT {_blank('ucic')}
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ucic ORDER BY source_file DESC NULLS LAST,
      acct DESC NULLS LAST, city DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST{extra_order}) AS rn
    FROM v) WHERE rn = 1
), p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ucic ORDER BY persona DESC NULLS LAST,
      last_txn_date_cred DESC NULLS LAST, last_txn_date_debit DESC NULLS LAST) AS rn FROM persona_feed) WHERE rn = 1
), city_map AS (SELECT raw_value, clean_value FROM ({LOOKUP_DEDUP_SQL}) WHERE kind = 'city')
SELECT c.ucic,
  CASE WHEN regexp_full_match(trim(c.age), '[0-9]+') THEN try_cast(trim(c.age) AS INTEGER) END AS age,
  c.gender, c.city, coalesce(m.clean_value, c.city) AS cleaned_city_name,
  CASE WHEN coalesce(m.clean_value, c.city) IS NOT DISTINCT FROM c.city THEN 0 ELSE 1 END AS verify,
  c.employment_status, c.marital_status, p.persona, p.last_txn_date_cred, p.last_txn_date_debit
FROM c LEFT JOIN city_map m ON m.raw_value = c.city LEFT JOIN p ON p.ucic = c.ucic
"""


CREDIT_CUSTOMERS_SQL = _customers_sql("credit")
DEBIT_CUSTOMERS_SQL = _customers_sql("debit")

CUSTOMER_MASTER_SQL = f"""
SELECT * FROM ({DEBIT_CUSTOMERS_SQL})
UNION ALL
SELECT * FROM ({CREDIT_CUSTOMERS_SQL}) WHERE ucic NOT IN (SELECT ucic FROM ({DEBIT_CUSTOMERS_SQL}))
"""

CREDIT_STATEMENTS_SQL = f"""
SELECT customer_code, trim(accountno) AS accountno, month,
  {_money('tad', False)} AS tad, {_money('late_fee', False)} AS late_fee, {_money('ovl_fee', False)} AS ovl_fee,
  {_money('othr_fee', False)} AS othr_fee, {_money('mem_fee', False)} AS mem_fee, fee_type,
  {_money('service_tax', False)} AS service_tax, {_money('interest', False)} AS interest, bc1, bc2,
  {_money('crlimit', False)} AS crlimit, {_money('cash_limit', False)} AS cash_limit,
  {_date('stm_date')} AS stm_date, {_date('pmt_due_date')} AS pmt_due_date,
  {_money('unbilled_principal', False)} AS unbilled_principal
FROM statement_feed WHERE accountno IS DISTINCT FROM 'accountno' AND NOT {_blank('accountno')}
"""

ATTRIBUTED_SQL = f"""
SELECT t.*, a.ucic FROM ({CARD_TRANSACTIONS_SQL}) t JOIN ({CARD_ACCOUNTS_SQL}) a USING (account_no)
"""

SCORING_TRANSACTIONS_SQL = f"""
SELECT * REPLACE (trim(cleaned_merchant_category) AS cleaned_merchant_category)
FROM ({ATTRIBUTED_SQL}) WHERE date_of_txn IS NOT NULL AND date_of_txn <= {AS_OF}
"""

MERCHANT_ACTIVITY_SQL = f"""
SELECT cleaned_merchant_category, cleaned_merchant_name, count(*) AS txn_count, max(date_of_txn) AS last_txn_date,
  CAST({AS_OF} - max(date_of_txn) AS INTEGER) AS days_from_last_txn
FROM ({SCORING_TRANSACTIONS_SQL}) WHERE cleaned_merchant_category IS NOT NULL
GROUP BY cleaned_merchant_category, cleaned_merchant_name
"""

CUSTOMER_MERCHANT_ACTIVITY_SQL = f"""
SELECT ucic, cleaned_merchant_category, cleaned_merchant_name, count(*) AS txn_count,
  max(date_of_txn) AS last_txn_date, CAST({AS_OF} - max(date_of_txn) AS INTEGER) AS days_from_last_txn
FROM ({SCORING_TRANSACTIONS_SQL})
GROUP BY ucic, cleaned_merchant_category, cleaned_merchant_name
"""

_WEIGHT = (
    "CAST(txn_count AS DOUBLE) * exp(-CAST(days_from_last_txn AS DOUBLE) / "
    f"CASE WHEN cleaned_merchant_category IN ({FAST_DECAY_SQL}) THEN 14.0 ELSE 60.0 END)"
)
_QUARTILE = (
    "CASE WHEN id < n // 4 THEN 1 WHEN id < 2 * (n // 4) THEN 2 WHEN id < 3 * (n // 4) THEN 3 ELSE 4 END"
)

MERCHANT_SCORES_SQL = f"""
WITH w AS (
  SELECT cleaned_merchant_category, cleaned_merchant_name, {_WEIGHT} AS merchant_weight
  FROM ({MERCHANT_ACTIVITY_SQL}) WHERE cleaned_merchant_category IN ({SCORED_CATEGORIES_SQL})
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cleaned_merchant_category
      ORDER BY merchant_weight DESC, cleaned_merchant_name ASC NULLS LAST) - 1 AS id,
    count(*) OVER (PARTITION BY cleaned_merchant_category) AS n
  FROM w
)
SELECT id, cleaned_merchant_category, cleaned_merchant_name, merchant_weight, {_QUARTILE} AS quartile FROM r
"""

CUSTOMER_MERCHANT_SCORES_SQL = f"""
WITH w AS (
  SELECT ucic, cleaned_merchant_category, cleaned_merchant_name, {_WEIGHT} AS merchant_weight
  FROM ({CUSTOMER_MERCHANT_ACTIVITY_SQL}) WHERE cleaned_merchant_category IN ({SCORED_CATEGORIES_SQL})
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cleaned_merchant_category
      ORDER BY merchant_weight DESC, cleaned_merchant_name ASC NULLS LAST, ucic ASC NULLS LAST) - 1 AS id,
    count(*) OVER (PARTITION BY cleaned_merchant_category) AS n
  FROM w
)
SELECT id, ucic, cleaned_merchant_category, cleaned_merchant_name, merchant_weight, {_QUARTILE} AS quartile FROM r
"""

MERCHANT_RANK_SQL = f"""
SELECT cleaned_merchant_category, cleaned_merchant_name, merchant_weight, CAST(id + 1 AS INTEGER) AS rank
FROM ({MERCHANT_SCORES_SQL})
"""

TAGGED_TRANSACTIONS_SQL = f"""
SELECT t.ucic, t.account_no, t.date_of_txn, t.amount, t.cleaned_merchant_name, t.tid, g.range_subcat
FROM ({ATTRIBUTED_SQL}) t JOIN merchant_tags g ON g.display_merchant_name = t.cleaned_merchant_name
"""

TERM_FREQUENCY_SQL = f"""
SELECT ucic, range_subcat, count(*) AS tf FROM ({TAGGED_TRANSACTIONS_SQL})
WHERE range_subcat IS NOT NULL GROUP BY ucic, range_subcat
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT range_subcat, count(DISTINCT ucic) AS doc_freq,
  (SELECT count(DISTINCT ucic) FROM ({TAGGED_TRANSACTIONS_SQL})) AS total_docs
FROM ({TAGGED_TRANSACTIONS_SQL}) WHERE range_subcat IS NOT NULL GROUP BY range_subcat
"""

TFIDF_AFFINITY_SQL = f"""
SELECT tf.ucic, tf.range_subcat, tf.tf, d.doc_freq, ln(d.total_docs / d.doc_freq) AS idf,
  tf.tf * ln(d.total_docs / d.doc_freq) AS tf_idfscore
FROM ({TERM_FREQUENCY_SQL}) tf JOIN ({DOCUMENT_FREQUENCY_SQL}) d USING (range_subcat)
"""

INSURANCE_CLASSIFICATION_SQL = f"""
SELECT ucic, account_no, date_of_txn, amount, cleaned_merchant_name, cleaned_merchant_category, tid,
  CASE WHEN contains(cleaned_merchant_name, 'life ins') THEN 1 ELSE 0 END AS is_life,
  CASE WHEN contains(cleaned_merchant_name, 'health') THEN 1 ELSE 0 END AS is_health,
  CASE WHEN cleaned_merchant_name IS NOT NULL AND trim(cleaned_merchant_category) = 'Insurance'
    AND NOT contains(cleaned_merchant_name, 'life ins') AND NOT contains(cleaned_merchant_name, 'health')
    THEN 1 ELSE 0 END AS is_auto
FROM ({ATTRIBUTED_SQL})
"""


def _latest_kind(kind: str) -> str:
    return f"""
  SELECT ucic, date_of_txn AS date_of_txn_{kind}, amount AS amount_{kind} FROM (
    SELECT ucic, date_of_txn, amount, row_number() OVER (PARTITION BY ucic
      ORDER BY date_of_txn DESC, amount DESC NULLS LAST) AS rn
    FROM ({INSURANCE_CLASSIFICATION_SQL}) WHERE is_{kind} = 1 AND date_of_txn IS NOT NULL) WHERE rn = 1
"""


INSURANCE_PROFILE_SQL = f"""
WITH cust AS (SELECT DISTINCT ucic FROM ({ATTRIBUTED_SQL})),
l AS ({_latest_kind('life')}), h AS ({_latest_kind('health')}), a AS ({_latest_kind('auto')})
SELECT c.ucic,
  l.amount_life, l.date_of_txn_life, CASE WHEN l.date_of_txn_life IS NULL THEN 0 ELSE 1 END AS has_life_ins,
  h.amount_health, h.date_of_txn_health, CASE WHEN h.date_of_txn_health IS NULL THEN 0 ELSE 1 END AS has_health_ins,
  a.amount_auto, a.date_of_txn_auto, CASE WHEN a.date_of_txn_auto IS NULL THEN 0 ELSE 1 END AS has_auto_ins
FROM cust c LEFT JOIN l USING (ucic) LEFT JOIN h USING (ucic) LEFT JOIN a USING (ucic)
"""

RENEWALS_DUE_SQL = f"""
WITH p AS ({INSURANCE_PROFILE_SQL}), k AS (
  SELECT ucic, 'auto' AS kind, date_of_txn_auto AS date_of_txn, amount_auto AS amount FROM p
  UNION ALL SELECT ucic, 'health', date_of_txn_health, amount_health FROM p
  UNION ALL SELECT ucic, 'life', date_of_txn_life, amount_life FROM p
)
SELECT ucic, kind, date_of_txn, amount, CAST({AS_OF} - date_of_txn AS INTEGER) AS days_since
FROM k WHERE {AS_OF} - date_of_txn IN (335, 358)
"""

TRANSACTING_CUSTOMERS_SQL = f"SELECT DISTINCT ucic FROM ({ATTRIBUTED_SQL})"

ATTRIBUTION_AUDIT_SQL = f"""
SELECT count(*) AS transactions, count(a.account_no) AS attributed, count(*) - count(a.account_no) AS orphans
FROM ({CARD_TRANSACTIONS_SQL}) t LEFT JOIN ({CARD_ACCOUNTS_SQL}) a USING (account_no)
"""

TRANSACTION_CALENDAR_SQL = f"""
SELECT account_no, cleaned_merchant_category, cleaned_merchant_name, amount, date_of_txn,
  dayname(date_of_txn) AS weekday, day(date_of_txn) AS day, month(date_of_txn) AS month,
  year(date_of_txn) AS year, least(4, (day(date_of_txn) - 1) // 7 + 1) AS week_no
FROM ({CARD_TRANSACTIONS_SQL}) WHERE date_of_txn IS NOT NULL
"""

DISTINCT_TRANSACTIONS_SQL = f"""
SELECT account_no, type, date_of_txn, amount, merchant_name, cleaned_merchant_name, cleaned_merchant_category,
  tid, count(*) AS lines
FROM ({UNIFIED_TRANSACTIONS_SQL})
GROUP BY account_no, type, date_of_txn, amount, merchant_name, cleaned_merchant_name, cleaned_merchant_category, tid
"""

ACCOUNT_MIX_SQL = f"""
SELECT ucic, count(*) FILTER (WHERE type = 'credit') AS credit_accounts,
  count(*) FILTER (WHERE type = 'debit') AS debit_accounts
FROM ({CARD_ACCOUNTS_SQL}) GROUP BY ucic
"""


def _allowance_sql(as_of: str) -> str:
    return f"""
SELECT ucic, year({as_of}) AS year, month({as_of}) AS month,
  CASE WHEN credit_accounts = 1 AND debit_accounts >= 1 THEN 16 ELSE 8 END AS total_sms
FROM ({ACCOUNT_MIX_SQL})
WHERE (credit_accounts = 1 AND debit_accounts >= 1) OR (credit_accounts = 1 AND debit_accounts = 0)
   OR (credit_accounts = 0 AND debit_accounts = 1)
"""


QUOTA_ALLOWANCE_SQL = _allowance_sql(AS_OF)

ACCOUNT_LIMITS_SQL = f"""
SELECT a.ucic, a.account_no, s.cash_limit, s.crlimit FROM ({CARD_ACCOUNTS_SQL}) a JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY accountno ORDER BY stm_date DESC NULLS LAST,
      month DESC NULLS LAST, crlimit DESC NULLS LAST, cash_limit DESC NULLS LAST) AS rn
    FROM ({CREDIT_STATEMENTS_SQL})) WHERE rn = 1
) s ON s.accountno = a.account_no
WHERE a.type = 'credit'
"""

ELIGIBILITY_SQL = f"""
SELECT product, ucic, amount, interest, limit_amount, flag FROM (
  SELECT product, trim(ucic) AS ucic, amount, interest, limit_amount, flag,
    row_number() OVER (PARTITION BY product, trim(ucic) ORDER BY source_file DESC NULLS LAST,
      amount DESC NULLS LAST, interest DESC NULLS LAST, limit_amount DESC NULLS LAST, flag DESC NULLS LAST) AS rn
  FROM eligibility_feed WHERE NOT {_blank('ucic')}) WHERE rn = 1
"""

OFFER_CATALOG_SQL = """
SELECT * REPLACE (try_strptime(CAST(delivery_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') AS delivery_date),
  strftime(time, '%H:%M:%S') AS send_time
FROM offer_catalog
"""

_WEEKDAY_NUMBER = (
    "CASE day_of_the_week WHEN 'Sunday' THEN 0 WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 "
    "WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 END"
)


def _schedule_sql(as_of: str) -> str:
    return f"""
SELECT *, CASE WHEN week_no BETWEEN 1 AND 4 AND time IS NOT NULL AND ({_WEEKDAY_NUMBER}) IS NOT NULL THEN
  make_timestamp(year({as_of}), month({as_of}),
    CAST((((({_WEEKDAY_NUMBER}) - dayofweek(date_trunc('month', {as_of}))) % 7) + 7) % 7 + 1 + 7 * (week_no - 1) AS BIGINT),
    hour(time), minute(time), CAST(second(time) AS DOUBLE)) END AS delivery_ts
FROM offer_catalog
"""


OFFER_SCHEDULE_SQL = f"SELECT offer_id, campaign_rules, delivery_ts AS delivery_date FROM ({_schedule_sql(AS_OF)})"

SAME_DAY_SCHEDULE_SQL = f"""
SELECT offer_id, campaign_rules, CASE WHEN time IS NOT NULL THEN
  make_timestamp(2016, 7, 1, hour(time), minute(time), CAST(second(time) AS DOUBLE)) END AS delivery_date
FROM offer_catalog
"""

OFFER_PICK_SQL = f"""
SELECT campaign_rules, card_type, offer_id, campaign_id, sms_text_1, sms_text_2, delivery_ts AS delivery_date FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_rules, card_type ORDER BY offer_id) AS rn
  FROM ({_schedule_sql(AS_OF)}) WHERE delivery_ts IS NOT NULL) WHERE rn = 1
"""

CARD_OFFER_MATCH_SQL = f"""
SELECT a.account_no, a.ucic, a.card_type, p.offer_id, p.campaign_id
FROM ({CARD_ACCOUNTS_SQL}) a
LEFT JOIN ({OFFER_PICK_SQL}) p ON p.campaign_rules = 'Credit card Feature offer' AND p.card_type = a.card_type
WHERE a.type = 'credit'
"""

OFFER_HISTORY_SQL = """
SELECT customer_code AS ucic, offer_id, count(*) AS messages, min(created_on) AS first_created_on
FROM message_outbox GROUP BY customer_code, offer_id
"""

QUOTA_USAGE_SQL = """
WITH m AS (
  SELECT o.customer_code AS ucic,
    CASE c.campaign_type WHEN 'mandatory' THEN 'mandatory' WHEN 'soft_mandatory' THEN 'soft_mandatory'
      WHEN 'financial' THEN 'soft_mandatory' WHEN 'auto_reco' THEN 'auto_reco' END AS bucket
  FROM message_outbox o LEFT JOIN offer_catalog c USING (offer_id)
  WHERE year(o.delivery_date) = 2016 AND month(o.delivery_date) = 6
), n AS (
  SELECT ucic, count(*) FILTER (WHERE bucket = 'mandatory') AS nm,
    count(*) FILTER (WHERE bucket = 'soft_mandatory') AS ns, count(*) FILTER (WHERE bucket = 'auto_reco') AS na
  FROM m WHERE bucket IS NOT NULL GROUP BY ucic
), l AS (
  SELECT ucic, max(total_sms) AS total_sms, max(mandatory) AS mandatory, max(soft_mandatory) AS soft_mandatory,
    max(auto_reco) AS auto_reco
  FROM quota_ledger WHERE year = 2016 AND month = 6 GROUP BY ucic
)
SELECT coalesce(l.ucic, n.ucic) AS ucic, 2016 AS year, 6 AS month, l.total_sms,
  CAST(coalesce(l.mandatory, 0) + coalesce(n.nm, 0) + coalesce(l.soft_mandatory, 0) + coalesce(n.ns, 0)
    + coalesce(l.auto_reco, 0) + coalesce(n.na, 0) AS INTEGER) AS sms_sent,
  CAST(coalesce(l.mandatory, 0) + coalesce(n.nm, 0) AS INTEGER) AS mandatory,
  CAST(coalesce(l.soft_mandatory, 0) + coalesce(n.ns, 0) AS INTEGER) AS soft_mandatory,
  CAST(coalesce(l.auto_reco, 0) + coalesce(n.na, 0) AS INTEGER) AS auto_reco
FROM l FULL OUTER JOIN n ON l.ucic = n.ucic
"""

QUOTA_REPORT_SQL = f"""
SELECT coalesce(a.ucic, u.ucic) AS ucic, a.total_sms, coalesce(u.sms_sent, 0) AS sms_sent,
  CASE WHEN a.total_sms IS NOT NULL AND coalesce(u.sms_sent, 0) > a.total_sms THEN 1 ELSE 0 END AS over_quota
FROM ({_allowance_sql("DATE '2016-06-01'")}) a FULL OUTER JOIN ({QUOTA_USAGE_SQL}) u ON a.ucic = u.ucic
"""

DORMANCY_SEGMENTS_SQL = f"""
WITH c AS ({CUSTOMER_MASTER_SQL}), k AS (
  SELECT ucic, 'credit' AS product, last_txn_date_cred AS last_txn_date FROM c
  UNION ALL SELECT ucic, 'debit', last_txn_date_debit FROM c
)
SELECT ucic, product, last_txn_date,
  CASE WHEN last_txn_date = 'NA' THEN 'never_used'
    WHEN {_date('last_txn_date')} IS NOT NULL AND (
      (year({AS_OF}) - year({_date('last_txn_date')})) * 12 + month({AS_OF}) - month({_date('last_txn_date')})
      + CASE WHEN day({AS_OF}) = day({_date('last_txn_date')})
              OR (day({AS_OF}) = day(last_day({AS_OF})) AND day({_date('last_txn_date')}) = day(last_day({_date('last_txn_date')})))
             THEN 0 ELSE (day({AS_OF}) - day({_date('last_txn_date')})) / 31.0 END) > 3
    THEN 'inactive' END AS segment
FROM k
"""

SEASONAL_AUDIENCE_SQL = f"""
SELECT * FROM ({ELIGIBILITY_SQL})
WHERE (product = 'cash_loan' AND month({AS_OF}) IN (2, 4, 6, 8, 10, 12))
   OR (product = 'limit_enhancement' AND month({AS_OF}) IN (1, 4, 7, 11))
   OR (product = 'card_insurance' AND month({AS_OF}) IN (6, 12))
"""

FEED_MANIFEST_SQL = """
WITH f AS (
  SELECT 'holder_feed' AS feed_table, source_file FROM holder_feed
  UNION ALL SELECT 'txn_feed', source_file FROM txn_feed
  UNION ALL SELECT 'savings_feed', source_file FROM savings_feed
  UNION ALL SELECT 'statement_feed', source_file FROM statement_feed
  UNION ALL SELECT 'eligibility_feed', source_file FROM eligibility_feed
), g AS (
  SELECT feed_table, source_file, count(*) AS lines,
    CASE WHEN contains(source_file, '.') THEN regexp_extract(source_file, '^(.*)\\.[^.]*$', 1) ELSE source_file END AS file_stem
  FROM f GROUP BY feed_table, source_file
)
SELECT feed_table, source_file, file_stem,
  CASE WHEN regexp_matches(file_stem, '(^|[^0-9])[0-9]{8}$') THEN CAST(try_strptime(right(file_stem, 8), '%Y%m%d') AS DATE)
       WHEN regexp_matches(file_stem, '(^|[^0-9])[0-9]{6}$') THEN CAST(try_strptime(right(file_stem, 6) || '01', '%Y%m%d') AS DATE)
  END AS file_date, lines
FROM g
"""

TRANSACTION_EXPORT_SQL = f"""
WITH d AS (
  SELECT DISTINCT account_no, {_date('date_of_txn')} AS date, try_cast(amount AS DOUBLE) AS amount, merchant_name,
    category, tid
  FROM txn_feed WHERE feed = 'credit'
)
SELECT 0 AS id, d.account_no AS account_number, '' AS account_id, '' AS tier,
  coalesce(m.clean_value, d.merchant_name) AS merchant, 0 AS merchant_id, d.date, 0 AS week_num, 0 AS month,
  0 AS year, d.amount, d.category AS merchant_category, '' AS category_id, '' AS customer_code, 0 AS customer_id,
  d.tid, 'credit' AS type, '' AS service, '' AS gender, 0 AS age, '' AS maritial_status, 0 AS city_id, '' AS city,
  0 AS persona_id, '' AS persona, CAST(0.0 AS DOUBLE) AS latitude, CAST(0.0 AS DOUBLE) AS longitude,
  CASE WHEN coalesce(m.clean_value, d.merchant_name) IS NOT DISTINCT FROM d.merchant_name THEN 0 ELSE 1 END AS verify,
  0 AS is_processed, 0 AS redemption_flag, 0 AS campaign_id
FROM d LEFT JOIN ({LOOKUP_DEDUP_SQL}) m ON m.kind = 'merchant' AND m.raw_value = d.merchant_name
"""

CUSTOMER_EXPORT_SQL = f"""
SELECT 0 AS customer_id, ucic AS customer_code, persona AS persona_name, 0 AS persona_id, age, NULL AS dob, gender,
  marital_status, employment_status AS employment_type, cleaned_city_name AS city_name, 0 AS city_id,
  CAST(0.0 AS DOUBLE) AS latitude, CAST(0.0 AS DOUBLE) AS longitude, 0 AS count, 0 AS customer_activity, verify, 0 AS is_processed,
  NULL AS created_on, NULL AS updated_on
FROM ({DEBIT_CUSTOMERS_SQL})
"""

TEMPLATE_RENDER_SQL = f"""
WITH e AS ({ELIGIBILITY_SQL}), o AS (
  SELECT offer_id, campaign_rules, 1 AS text_no, sms_text_1 AS text FROM offer_catalog
  UNION ALL SELECT offer_id, campaign_rules, 2, sms_text_2 FROM offer_catalog
)
SELECT e.product, e.ucic, o.offer_id, o.text_no,
  CASE e.product
    WHEN 'cash_loan' THEN CASE
      WHEN contains(o.text, '<pql>') AND coalesce(e.amount, '') = '' THEN NULL
      WHEN contains(o.text, '<ir>') AND coalesce(e.interest, '') = '' THEN NULL
      ELSE replace(replace(replace(o.text, '<bn>', 'Example Bank'), '<pql>', coalesce(e.amount, '')), '<ir>', coalesce(e.interest, '')) END
    WHEN 'limit_enhancement' THEN CASE
      WHEN contains(o.text, '<lef>') AND coalesce(e.limit_amount, '') = '' THEN NULL
      ELSE replace(replace(o.text, '<bn>', 'Example Bank'), '<lef>', coalesce(e.limit_amount, '')) END
    ELSE replace(o.text, '<bn>', 'Example Bank') END AS message_text
FROM e JOIN o ON o.campaign_rules = CASE e.product WHEN 'cash_loan' THEN 'Cash loan'
  WHEN 'limit_enhancement' THEN 'Limit enhancement' WHEN 'card_insurance' THEN 'Card insurance' END
"""

CASH_LOAN_CAMPAIGN_SQL = f"""
WITH aud AS (SELECT * FROM ({ELIGIBILITY_SQL}) WHERE product = 'cash_loan'
    AND month({PRODUCT_AS_OF}) IN (2, 4, 6, 8, 10, 12)),
st AS (SELECT a.*, r.cash_loan AS state FROM aud a LEFT JOIN rotation_log r USING (ucic)),
offer AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY offer_id) AS rn
    FROM ({_schedule_sql(PRODUCT_AS_OF)}) WHERE campaign_rules = 'Cash loan' AND delivery_ts IS NOT NULL) WHERE rn = 1),
d AS (
  SELECT st.ucic, st.state, CASE WHEN st.state = 1 THEN 2 ELSE 1 END AS next_state, o.offer_id, o.campaign_id,
    o.delivery_ts AS delivery_date, CASE WHEN st.state = 1 THEN o.sms_text_2 ELSE o.sms_text_1 END AS text,
    st.amount, st.interest
  FROM st CROSS JOIN offer o
)
SELECT ucic, 'cash_loan' AS track, state, next_state, offer_id, campaign_id, delivery_date,
  replace(replace(replace(text, '<bn>', 'Example Bank'), '<pql>', coalesce(amount, '')), '<ir>', coalesce(interest, ''))
    AS message_text
FROM d
WHERE NOT ((contains(text, '<pql>') AND coalesce(amount, '') = '') OR (contains(text, '<ir>') AND coalesce(interest, '') = ''))
"""

MANDATORY_CAMPAIGN_SQL = f"""
WITH holders AS (
  SELECT ucic, card_type FROM (SELECT ucic, card_type, row_number() OVER (PARTITION BY ucic ORDER BY account_no) AS rn
    FROM ({CARD_ACCOUNTS_SQL}) WHERE type = 'credit') WHERE rn = 1
), sched AS (SELECT * FROM ({_schedule_sql(AS_OF)}) WHERE campaign_type = 'mandatory' AND delivery_ts IS NOT NULL),
generic AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY campaign_rules ORDER BY offer_id) AS rn FROM sched)
  WHERE rn = 1),
feature AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_type ORDER BY offer_id) AS rn FROM sched
  WHERE campaign_rules = 'Credit card Feature offer') WHERE rn = 1),
spend AS (
  SELECT h.ucic, 'mandatory_spend' AS track, r.sms_text_rotation AS state,
    CASE WHEN r.sms_text_rotation = 1 THEN 2 ELSE 1 END AS next_state, g.offer_id, g.campaign_id,
    g.delivery_ts AS delivery_date,
    replace(CASE WHEN r.sms_text_rotation = 1 THEN g.sms_text_2 ELSE g.sms_text_1 END, '<bn>', 'Example Bank') AS message_text
  FROM holders h LEFT JOIN rotation_log r USING (ucic) JOIN generic g ON g.campaign_rules = 'Spend offer wall'
), offer_track AS (
  SELECT h.ucic, 'mandatory_offer' AS track, r.offer_rotation AS state,
    CASE WHEN r.offer_rotation = 1 THEN 2 WHEN r.offer_rotation = 2 THEN 3 ELSE 1 END AS next_state,
    CASE WHEN r.offer_rotation = 1 THEN 'Bank offer wall' WHEN r.offer_rotation = 2 THEN 'Program Update'
      ELSE 'Credit card Feature offer' END AS rule, h.card_type
  FROM holders h LEFT JOIN rotation_log r USING (ucic)
), offer_msgs AS (
  SELECT t.ucic, t.track, t.state, t.next_state, coalesce(g.offer_id, f.offer_id) AS offer_id,
    coalesce(g.campaign_id, f.campaign_id) AS campaign_id, coalesce(g.delivery_ts, f.delivery_ts) AS delivery_date,
    replace(coalesce(g.sms_text_2, f.sms_text_2), '<bn>', 'Example Bank') AS message_text
  FROM offer_track t
  LEFT JOIN generic g ON t.rule <> 'Credit card Feature offer' AND g.campaign_rules = t.rule
  LEFT JOIN feature f ON t.rule = 'Credit card Feature offer' AND f.card_type = t.card_type
)
SELECT * FROM spend WHERE message_text IS NOT NULL
UNION ALL SELECT * FROM offer_msgs WHERE offer_id IS NOT NULL AND message_text IS NOT NULL
"""


def _same_day_offer_sql(rule: str) -> str:
    return f"""
  SELECT offer_id, campaign_id, sms_text_1, sms_text_2,
    make_timestamp(2016, 7, 1, hour(time), minute(time), CAST(second(time) AS DOUBLE)) AS delivery_date
  FROM offer_catalog WHERE campaign_rules = '{rule}' AND time IS NOT NULL
  ORDER BY offer_id LIMIT 1
"""


def _dormancy_campaign_sql(track: str, product: str, segment: str, column: str, steps: dict, default: tuple) -> str:
    """Outcome rows of one dormancy track; ``steps`` maps a stored state to (rule, text, next)."""
    cases = []
    for state, (rule, text, nxt) in steps.items():
        cases.append((f"s.state = {state}", rule, text, nxt))
    rule_case = "CASE " + " ".join(f"WHEN {c} THEN '{r}'" for c, r, _, _ in cases) + f" ELSE '{default[0]}' END"
    text_case = "CASE " + " ".join(f"WHEN {c} THEN {t}" for c, _, t, _ in cases) + f" ELSE {default[1]} END"
    next_case = "CASE " + " ".join(f"WHEN {c} THEN {n}" for c, _, _, n in cases) + f" ELSE {default[2]} END"
    rules = sorted({r for _, r, _, _ in cases} | {default[0]})
    offers = " UNION ALL ".join(f"SELECT '{r}' AS rule, * FROM ({_same_day_offer_sql(r)})" for r in rules)
    return f"""
WITH aud AS (SELECT ucic FROM ({DORMANCY_SEGMENTS_SQL}) WHERE product = '{product}' AND segment = '{segment}'),
s AS (SELECT a.ucic, r.{column} AS state FROM aud a LEFT JOIN rotation_log r USING (ucic)),
d AS (SELECT ucic, state, {rule_case} AS rule, {text_case} AS text_no, {next_case} AS next_state FROM s),
o AS ({offers})
SELECT d.ucic, '{track}' AS track, d.state, d.next_state, o.offer_id, o.campaign_id, o.delivery_date,
  replace(CASE WHEN d.text_no = 1 THEN o.sms_text_1 ELSE o.sms_text_2 END, '<bn>', 'Example Bank') AS message_text
FROM d JOIN o ON o.rule = d.rule
WHERE CASE WHEN d.text_no = 1 THEN o.sms_text_1 ELSE o.sms_text_2 END IS NOT NULL
"""


CREDIT_ACTIVATION_CAMPAIGN_SQL = _dormancy_campaign_sql(
    "credit_activation", "credit", "never_used", "credit_nump",
    {1: ("Spend offer wall", 2, 2), 2: ("NUMP card replacement", 2, 3), 3: ("Bank offer wall", 2, 1)},
    ("Bank offer wall", 1, 1),
)
CREDIT_WINBACK_CAMPAIGN_SQL = _dormancy_campaign_sql(
    "credit_winback", "credit", "inactive", "credit_inactive",
    {1: ("Spend offer wall", 2, 2), 2: ("Bank offer wall", 2, 3)},
    ("Bank offer wall", 1, 1),
)
DEBIT_ACTIVATION_CAMPAIGN_SQL = _dormancy_campaign_sql(
    "debit_activation", "debit", "never_used", "debit_nump",
    {1: ("Spend offer wall", 2, 2), 2: ("NUNP Tax saving", 2, 3), 3: ("Bank offer wall", 2, 1)},
    ("Bank offer wall", 1, 1),
)
DEBIT_WINBACK_CAMPAIGN_SQL = _dormancy_campaign_sql(
    "debit_winback", "debit", "inactive", "debit_inactive",
    {1: ("Trending offer", 2, 2)},
    ("Trending offer", 1, 1),
)


def _product_campaign_sql(product: str, rule: str, months: str, as_of: str, fills: dict[str, str]) -> str:
    replaced = "replace(text, '<bn>', 'Example Bank')"
    missing = []
    for token, col in fills.items():
        replaced = f"replace({replaced}, '{token}', coalesce({col}, ''))"
        missing.append(f"(contains(text, '{token}') AND coalesce({col}, '') = '')")
    keep = "NOT (" + " OR ".join(missing) + ")" if missing else "TRUE"
    return f"""
WITH aud AS (SELECT * FROM ({ELIGIBILITY_SQL}) WHERE product = '{product}' AND month({as_of}) IN ({months})),
st AS (SELECT a.*, r.{product} AS state FROM aud a LEFT JOIN rotation_log r USING (ucic)),
offer AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY offer_id) AS rn
    FROM ({_schedule_sql(as_of)}) WHERE campaign_rules = '{rule}' AND delivery_ts IS NOT NULL) WHERE rn = 1),
d AS (
  SELECT st.*, CASE WHEN st.state = 1 THEN 2 ELSE 1 END AS next_state, o.offer_id, o.campaign_id,
    o.delivery_ts AS delivery_date, CASE WHEN st.state = 1 THEN o.sms_text_2 ELSE o.sms_text_1 END AS text
  FROM st CROSS JOIN offer o
)
SELECT ucic, '{product}' AS track, state, next_state, offer_id, campaign_id, delivery_date, {replaced} AS message_text
FROM d WHERE text IS NOT NULL AND {keep}
"""


CARD_INSURANCE_CAMPAIGN_SQL = _product_campaign_sql("card_insurance", "Card insurance", "6, 12", PRODUCT_AS_OF, {})
LIMIT_ENHANCEMENT_CAMPAIGN_SQL = _product_campaign_sql(
    "limit_enhancement", "Limit enhancement", "1, 4, 7, 11", AS_OF, {"<lef>": "limit_amount"}
)

RENEWAL_CAMPAIGN_SQL = f"""
WITH due AS (SELECT DISTINCT ucic, kind FROM ({RENEWALS_DUE_SQL})),
t AS (
  SELECT d.ucic, d.kind,
    CASE d.kind WHEN 'auto' THEN 'renewal_auto' WHEN 'health' THEN 'renewal_health' ELSE 'renewal_life' END AS track,
    CASE d.kind WHEN 'auto' THEN r.auto WHEN 'health' THEN r.health ELSE r.life END AS state,
    CASE d.kind WHEN 'auto' THEN 'Auto Insurance renewal' WHEN 'health' THEN 'Health insurance renewal'
      ELSE 'Life insurance' END AS rule
  FROM due d LEFT JOIN rotation_log r USING (ucic)
), o AS (
  SELECT * FROM (SELECT campaign_rules, offer_id, campaign_id, sms_text_1, sms_text_2,
      make_timestamp(2016, 7, 1, hour(time), minute(time), CAST(second(time) AS DOUBLE)) AS delivery_date,
      row_number() OVER (PARTITION BY campaign_rules ORDER BY offer_id) AS rn
    FROM offer_catalog WHERE time IS NOT NULL) WHERE rn = 1
)
SELECT t.ucic, t.track, t.state, CASE WHEN t.state = 1 THEN 2 ELSE 1 END AS next_state, o.offer_id, o.campaign_id,
  o.delivery_date, replace(CASE WHEN t.state = 1 THEN o.sms_text_2 ELSE o.sms_text_1 END, '<bn>', 'Example Bank') AS message_text
FROM t JOIN o ON o.campaign_rules = t.rule
WHERE CASE WHEN t.state = 1 THEN o.sms_text_2 ELSE o.sms_text_1 END IS NOT NULL
"""

COHORT_RESTRICTION_SQL = f"""
SELECT ucic, persona, last_txn_date_cred, last_txn_date_debit FROM ({CUSTOMER_MASTER_SQL})
WHERE ucic IN (SELECT ucic FROM cohort_list WHERE ucic IS NOT NULL)
"""
