with corpus as (from records where side = 'train' and is_example),
training as (select 0 as model, * from corpus)
select label, bucket, class_rows, feature_sum from binary_cells
