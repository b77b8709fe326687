SELECT * FROM semantic_adoption WHERE model_year >= 2020
