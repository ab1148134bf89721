-- What the exploration job returns.
SELECT * FROM exploration_headlines
