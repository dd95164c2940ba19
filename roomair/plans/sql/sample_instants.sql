-- Raw samples with the instant that their time text names, null if it is unreadable.
SELECT *, {{instant_of_time_text}} AS instant FROM raw_samples
