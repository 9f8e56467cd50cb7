-- with: _upserted_tables
select * from dim_artists
