with entries as (
    select distinct claim_log_id, pk, new_value, entry_date
    from claim_log
    where lower(rtrim(field_name)) = 'examinercode' and entry_date is not null
)
select claim_log_id, pk as claim_id, new_value as examiner, entry_date as assigned_date,
    (select min(later.entry_date) from entries later
     where later.pk = entries.pk and later.entry_date > entries.entry_date) as ended_date
from entries
