SELECT batch_no, customer_id,
       (year(run_ts) - year(birth_date)
        - (strftime(run_ts, '%m%d') < strftime(birth_date, '%m%d'))::int)::int AS age_calendar,
       trunc((run_ts::date - birth_date) / 365.25)::int AS age_days,
       coalesce(age_calendar <> age_days, false) AS differs
FROM typed_customers JOIN load_batches USING (batch_no) WHERE error_reason = ''
