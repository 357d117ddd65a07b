-- Subscription values outside Premium, Free, Trial, Enterprise.
SELECT subscription_tier AS value, count(*) AS rows FROM registrations
WHERE subscription_tier IS NOT NULL AND subscription_tier NOT IN ('Premium', 'Free', 'Trial', 'Enterprise')
GROUP BY 1
