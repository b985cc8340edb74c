-- uses: conversion_detail
SELECT source, count(*) AS conversions, count(*) FILTER (conv_type = 'COE') AS coes,
       count(*) FILTER (conv_type = 'POC') AS pocs, count(*) FILTER (lower(status) = 'won') AS won,
       count(*) / sum(count(*)) OVER () AS share
FROM conversion_detail
GROUP BY source
