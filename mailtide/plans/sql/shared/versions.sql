-- The complete saved models.
select *, version_no = max(version_no) over (partition by kind) as is_current
from saved_models
where is_complete
