SELECT * FROM ${first_encounters} WHERE NOT quarantined
