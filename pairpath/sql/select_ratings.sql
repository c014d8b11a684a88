SELECT user_id, movie_id, rating FROM movie_ratings
