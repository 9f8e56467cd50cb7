-- with: _upserted_tables
select * from fact_artist_popularity
