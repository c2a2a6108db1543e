SELECT DISTINCT * FROM step_trainer_landing
