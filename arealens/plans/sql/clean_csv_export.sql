SELECT * FROM {clean} c
