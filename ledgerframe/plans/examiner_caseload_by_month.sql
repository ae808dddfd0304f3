with entries as (
    select pk, new_value, entry_date
    from claim_log
    where lower(rtrim(field_name)) = 'examinercode' and entry_date is not null
),
months as (
    select unnest(generate_series(
        (select date_trunc('month', min(entry_date)) from entries),
        (select date_trunc('month', max(entry_date)) from entries),
        interval 1 month)) as month
),
latest as (
    select month, pk, max(entry_date) as at
    from months join entries on entry_date < month + interval 1 month
    group by month, pk
)
select upper(rtrim(new_value)) as examiner, cast(month as date) as month, count(distinct latest.pk) as claims
from latest join entries on entries.pk = latest.pk and entries.entry_date = latest.at
where new_value is not null
group by 1, 2
