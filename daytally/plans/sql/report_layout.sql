SELECT * EXCLUDE (name)
FROM {{habit_layouts}}
