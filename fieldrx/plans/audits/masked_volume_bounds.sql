-- What the published sheets allow each masked prescriber's volume to be.
WITH listed AS ${listed_prescribers}
FROM ${hidden_volume_bounds}
