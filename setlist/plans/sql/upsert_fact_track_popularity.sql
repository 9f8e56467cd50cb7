-- with: _upserted_tables
select * from fact_track_popularity
