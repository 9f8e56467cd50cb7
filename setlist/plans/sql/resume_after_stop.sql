-- with: _loaded_sizes
select * from loaded_sizes
