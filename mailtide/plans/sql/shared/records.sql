-- The valid records of both streams.
select *, label in ('0', '1') as is_example, md5(message) as text_id
from members
where reason is null
