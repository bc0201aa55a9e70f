SELECT * FROM $scored_points WHERE model_name = 'baseline'
