-- The user dimension stores this view as it is.
SELECT * FROM $dim_users
