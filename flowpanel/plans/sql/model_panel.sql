SELECT * FROM model_panel
