-- Fee of every notice or request as an exact amount, NULL when unusable.
SELECT topic, "partition", "offset", fee FROM judged WHERE kind IS NOT NULL
