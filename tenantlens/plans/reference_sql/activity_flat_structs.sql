-- Struct leaves of each event as underscore-named columns, arrays kept.
SELECT Id,
       ExportedArtifactInfo.ArtifactId AS ExportedArtifactInfo_ArtifactId,
       ExportedArtifactInfo.ArtifactType AS ExportedArtifactInfo_ArtifactType,
       ExportedArtifactInfo.ExportType AS ExportedArtifactInfo_ExportType,
       Schedules.Days AS Schedules_Days,
       Schedules.RefreshFrequency AS Schedules_RefreshFrequency,
       Schedules.Time AS Schedules_Time,
       Schedules.TimeZone AS Schedules_TimeZone,
       SubscriptionSchedule.Type AS SubscriptionSchedule_Type,
       SubscriptionSchedule.Time AS SubscriptionSchedule_Time,
       SubscriptionSchedule.WeekDays AS SubscriptionSchedule_WeekDays
FROM activity_events
