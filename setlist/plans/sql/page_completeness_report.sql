-- with: _completeness
select * from completeness
