-- with: _genre_models
select * from track_sum
